-- Per customer totals of payments, rentals paid for, and first and last payment dates.
WITH p AS (
  SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC, extract_ts DESC) = 1
)
SELECT customer_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(15,2)) AS revenue, count(DISTINCT rental_id) AS rentals_paid,
  min(payment_date) AS first_payment, max(payment_date) AS last_payment
FROM p GROUP BY customer_id
