-- Rentals still out per store as known at each extract.
WITH e AS (SELECT DISTINCT extract_ts AS at FROM rental),
s AS (
  SELECT e.at, r.* FROM e JOIN rental r ON r.extract_ts <= e.at WHERE r.rental_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY e.at, r.rental_id ORDER BY r.last_update DESC, (r.return_date IS NULL) DESC, r.inventory_id DESC) = 1
), inv AS (
  SELECT * FROM inventory QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY last_update DESC) = 1
)
SELECT s.at AS extract_ts, i.store_id, count(*) AS open_rentals
FROM s LEFT JOIN inv i ON i.inventory_id = s.inventory_id WHERE s.return_date IS NULL GROUP BY ALL
