-- The latest film catalogue without NULL descriptions, other gaps filled.
WITH f AS (
  SELECT * FROM film WHERE extract_ts = (SELECT max(extract_ts) FROM film)
  QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY last_update DESC) = 1
)
SELECT film_id, title, description, release_year, language_id, coalesce(original_language_id, language_id) AS original_language_id,
  rental_duration, rental_rate, coalesce(length, 0) AS length, replacement_cost, coalesce(rating, 'NR') AS rating,
  coalesce(special_features, '') AS special_features, last_update
FROM f WHERE description IS NOT NULL
