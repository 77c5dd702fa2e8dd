-- Monthly revenue per film rating through each payment's rental and inventory copy.
WITH p AS (
  SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC, extract_ts DESC) = 1
), r AS (
  SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, extract_ts DESC) = 1
), inv AS (
  SELECT * FROM inventory QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY last_update DESC) = 1
), f AS (
  SELECT film_id, rating FROM film QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY extract_ts DESC, last_update DESC) = 1
)
SELECT f.rating, CAST(date_trunc('month', p.payment_date) AS DATE) AS month, count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(15,2)) AS revenue
FROM p LEFT JOIN r ON r.rental_id = p.rental_id LEFT JOIN inv i ON i.inventory_id = r.inventory_id LEFT JOIN f ON f.film_id = i.film_id
GROUP BY ALL
