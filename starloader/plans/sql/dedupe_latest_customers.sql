-- One row per customer: the latest delivered version.
SELECT customer_id, extract_ts, store_id, first_name, last_name, email, address_id, active, create_date, last_update
FROM patron QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extract_ts DESC, last_update DESC,
  store_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
  address_id DESC NULLS LAST, active DESC NULLS LAST, create_date DESC NULLS LAST) = 1
