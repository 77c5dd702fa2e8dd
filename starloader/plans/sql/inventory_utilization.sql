-- Per inventory copy: rentals and the share of the 731-day span it spent rented out.
WITH r AS (
  SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, extract_ts DESC) = 1
), inv AS (
  SELECT * FROM inventory QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY last_update DESC) = 1
), per AS (
  SELECT inventory_id, count(*) AS rentals, sum((epoch(return_date) - epoch(rental_date)) / 86400.0) AS days_out FROM r GROUP BY ALL
)
SELECT i.inventory_id, i.film_id, i.store_id, CAST(coalesce(per.rentals, 0) AS BIGINT) AS rentals,
  CAST(coalesce(per.days_out, 0) AS DOUBLE) AS days_out, CAST(coalesce(per.days_out, 0) AS DOUBLE) / 731 AS utilization
FROM inv i LEFT JOIN per USING (inventory_id)
