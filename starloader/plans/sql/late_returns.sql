-- Rentals returned after their due date, or still out past it on 2025-01-01, with days late.
WITH r AS (
  SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, extract_ts DESC) = 1
), inv AS (
  SELECT * FROM inventory QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY last_update DESC) = 1
), f AS (
  SELECT film_id, rental_duration FROM film QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY extract_ts DESC, last_update DESC) = 1
), d AS (
  SELECT r.rental_id, r.customer_id, i.film_id, r.rental_date + to_days(CAST(f.rental_duration AS INTEGER)) AS due_date, r.return_date
  FROM r JOIN inv i USING (inventory_id) JOIN f ON f.film_id = i.film_id WHERE f.rental_duration IS NOT NULL
)
SELECT rental_id, customer_id, film_id, due_date, return_date,
  CAST(floor((epoch(coalesce(return_date, TIMESTAMP '2025-01-01 00:00:00')) - epoch(due_date)) / 86400) AS INTEGER) AS days_late,
  return_date IS NOT NULL AS returned
FROM d WHERE return_date > due_date OR (return_date IS NULL AND due_date < TIMESTAMP '2025-01-01 00:00:00')
