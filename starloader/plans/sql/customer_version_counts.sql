-- Number of customers per number of history versions.
WITH kept AS (
  SELECT * FROM patron QUALIFY row_number() OVER (PARTITION BY customer_id, extract_ts ORDER BY last_update DESC,
    store_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
    address_id DESC NULLS LAST, active DESC NULLS LAST, create_date DESC NULLS LAST) = 1
), lagged AS (
  SELECT *, lag(struct_pack(store_id, first_name, last_name, email, address_id, active, create_date))
    OVER (PARTITION BY customer_id ORDER BY extract_ts) AS p FROM kept
), v AS (
  SELECT customer_id, count(*) AS versions FROM lagged WHERE p IS NULL OR p.store_id IS DISTINCT FROM store_id
    OR p.first_name IS DISTINCT FROM first_name OR p.last_name IS DISTINCT FROM last_name OR p.email IS DISTINCT FROM email
    OR p.address_id IS DISTINCT FROM address_id OR p.active IS DISTINCT FROM active OR p.create_date IS DISTINCT FROM create_date
  GROUP BY customer_id
)
SELECT versions, count(*) AS customers FROM v GROUP BY versions
