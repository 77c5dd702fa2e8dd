-- Customers with no rental in the 90 days before 2025-01-01, with rental count and last rental.
WITH r AS (
  SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, extract_ts DESC) = 1
), per AS (
  SELECT customer_id, count(*) AS rentals, max(rental_date) AS last_rental,
    count(*) FILTER (WHERE rental_date >= TIMESTAMP '2024-10-03 00:00:00' AND rental_date < TIMESTAMP '2025-01-01 00:00:00') AS recent
  FROM r GROUP BY customer_id
)
SELECT c.customer_id, CAST(coalesce(p.rentals, 0) AS BIGINT) AS rentals, p.last_rental, coalesce(p.recent, 0) = 0 AS churned
FROM (SELECT DISTINCT customer_id FROM patron) c LEFT JOIN per p USING (customer_id)
