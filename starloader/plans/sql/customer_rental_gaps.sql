-- Each rental with the customer's previous rental and the seconds since it.
WITH r AS (
  SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, extract_ts DESC) = 1
)
SELECT rental_id, customer_id,
  lag(rental_id) OVER w AS prev_rental_id,
  CAST(epoch(rental_date) - epoch(lag(rental_date) OVER w) AS BIGINT) AS gap_seconds
FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date, rental_id)
