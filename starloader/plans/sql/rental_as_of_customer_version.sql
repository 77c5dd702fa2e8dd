-- Each rental bound to the customer version valid at its rental time.
WITH kept AS (
  SELECT * FROM patron QUALIFY row_number() OVER (PARTITION BY customer_id, extract_ts ORDER BY last_update DESC,
    store_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
    address_id DESC NULLS LAST, active DESC NULLS LAST, create_date DESC NULLS LAST) = 1
), lagged AS (
  SELECT *, lag(struct_pack(store_id, first_name, last_name, email, address_id, active, create_date))
    OVER (PARTITION BY customer_id ORDER BY extract_ts) AS p FROM kept
), starts AS (
  SELECT * FROM lagged WHERE p IS NULL OR p.store_id IS DISTINCT FROM store_id OR p.first_name IS DISTINCT FROM first_name
    OR p.last_name IS DISTINCT FROM last_name OR p.email IS DISTINCT FROM email OR p.address_id IS DISTINCT FROM address_id
    OR p.active IS DISTINCT FROM active OR p.create_date IS DISTINCT FROM create_date
), v AS (
  SELECT customer_id, store_id, extract_ts AS start_date, lead(extract_ts) OVER (PARTITION BY customer_id ORDER BY extract_ts) AS end_date FROM starts
), r AS (
  SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, extract_ts DESC) = 1
)
SELECT r.rental_id, r.customer_id, v.start_date AS version_start_date, v.store_id
FROM r LEFT JOIN v ON v.customer_id = r.customer_id AND v.start_date <= r.rental_date AND (v.end_date IS NULL OR r.rental_date < v.end_date)
