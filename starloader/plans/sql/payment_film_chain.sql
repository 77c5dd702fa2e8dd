-- Each payment carried through its rental and inventory copy to a film.
WITH p AS (
  SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC, extract_ts DESC) = 1
), r AS (
  SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, extract_ts DESC) = 1
), inv AS (
  SELECT * FROM inventory QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY last_update DESC) = 1
)
SELECT p.payment_id, p.rental_id, r.inventory_id, i.film_id,
  coalesce(i.film_id IN (SELECT film_id FROM film WHERE film_id IS NOT NULL), false) AS film_found
FROM p LEFT JOIN r ON r.rental_id = p.rental_id LEFT JOIN inv i ON i.inventory_id = r.inventory_id
