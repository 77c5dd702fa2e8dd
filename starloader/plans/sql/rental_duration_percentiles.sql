-- Exact median, 90th percentile and maximum rental duration in hours per film rating.
WITH r AS (
  SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, extract_ts DESC) = 1
), inv AS (
  SELECT * FROM inventory QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY last_update DESC) = 1
), f AS (
  SELECT film_id, rating FROM film QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY extract_ts DESC, last_update DESC) = 1
), h AS (
  SELECT f.rating, (epoch(r.return_date) - epoch(r.rental_date)) / 3600.0 AS hours
  FROM r LEFT JOIN inv i USING (inventory_id) LEFT JOIN f ON f.film_id = i.film_id WHERE r.return_date IS NOT NULL
)
SELECT rating, count(*) AS returned_rentals, quantile_disc(hours, 0.5) AS p50_hours, quantile_disc(hours, 0.9) AS p90_hours, max(hours) AS max_hours
FROM h GROUP BY rating
