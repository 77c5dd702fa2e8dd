-- The ten most-rented films, ties kept.
WITH r AS (
  SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, extract_ts DESC) = 1
), inv AS (
  SELECT * FROM inventory QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY last_update DESC) = 1
), f AS (
  SELECT film_id, title FROM film QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY extract_ts DESC, last_update DESC) = 1
), c AS (SELECT i.film_id, count(*) AS rentals FROM r JOIN inv i USING (inventory_id) GROUP BY ALL),
k AS (SELECT film_id, rentals, CAST(rank() OVER (ORDER BY rentals DESC) AS INTEGER) AS film_rank FROM c)
SELECT k.film_id, f.title, k.rentals, k.film_rank FROM k LEFT JOIN f USING (film_id) WHERE film_rank <= 10
