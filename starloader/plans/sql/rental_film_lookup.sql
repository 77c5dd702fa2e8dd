-- Each rental resolved to its film through its inventory copy.
WITH r AS (
  SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, extract_ts DESC) = 1
), inv AS (
  SELECT * FROM inventory QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY last_update DESC) = 1
), f AS (
  SELECT film_id, title, rating FROM film QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY extract_ts DESC, last_update DESC) = 1
)
SELECT r.rental_id, r.inventory_id, i.film_id, f.title, f.rating, f.film_id IS NOT NULL AS found
FROM r LEFT JOIN inv i ON i.inventory_id = r.inventory_id LEFT JOIN f ON f.film_id = i.film_id
