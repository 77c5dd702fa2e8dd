-- Daily rentals per store with a trailing seven-day total, every store and day included.
WITH r AS (
  SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, extract_ts DESC) = 1
), inv AS (
  SELECT * FROM inventory QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY last_update DESC) = 1
), daily AS (
  SELECT i.store_id, CAST(r.rental_date AS DATE) AS day, count(*) AS rentals
  FROM r JOIN inv i USING (inventory_id) GROUP BY ALL
), cal AS (
  SELECT s.store_id, CAST(d.day AS DATE) AS day
  FROM store s, generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS d(day)
)
SELECT c.store_id, c.day, CAST(coalesce(d.rentals, 0) AS BIGINT) AS rentals,
  CAST(sum(coalesce(d.rentals, 0)) OVER (PARTITION BY c.store_id ORDER BY c.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rentals_7d
FROM cal c LEFT JOIN daily d USING (store_id, day)
