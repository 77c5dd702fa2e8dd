-- Each rental with the previous rental at the same store (store of the rented copy) and the seconds since it.
WITH r AS (
  SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, extract_ts DESC) = 1
), inv AS (
  SELECT * FROM inventory QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY last_update DESC) = 1
), s AS (
  SELECT r.rental_id, i.store_id, r.rental_date FROM r JOIN inv i USING (inventory_id)
)
SELECT rental_id, store_id,
  lag(rental_id) OVER w AS prev_rental_id,
  CAST(epoch(rental_date) - epoch(lag(rental_date) OVER w) AS BIGINT) AS gap_seconds
FROM s WINDOW w AS (PARTITION BY store_id ORDER BY rental_date, rental_id)
