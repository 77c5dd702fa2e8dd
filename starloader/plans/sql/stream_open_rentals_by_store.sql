-- Rentals still out per store after every delivery, by each rental's row of greatest last_update.
WITH r AS (
  SELECT * FROM rental WHERE rental_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, (return_date IS NULL) DESC, inventory_id DESC) = 1
), inv AS (
  SELECT * FROM inventory QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY last_update DESC) = 1
)
SELECT i.store_id, count(*) AS open_rentals FROM r LEFT JOIN inv i ON i.inventory_id = r.inventory_id
WHERE r.return_date IS NULL GROUP BY ALL
