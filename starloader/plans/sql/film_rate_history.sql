-- Changes of a film's rental rate between consecutive extracts holding it.
WITH k AS (
  SELECT film_id, extract_ts, rental_rate FROM film
  QUALIFY row_number() OVER (PARTITION BY film_id, extract_ts ORDER BY last_update DESC) = 1
), l AS (SELECT *, lag(rental_rate) OVER (PARTITION BY film_id ORDER BY extract_ts) AS old_rate FROM k)
SELECT film_id, extract_ts, old_rate, rental_rate AS new_rate FROM l WHERE old_rate IS NOT NULL AND old_rate <> rental_rate
