-- Monthly revenue, payments and paying customers per store of the staff member who took each payment.
WITH p AS (
  SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC, extract_ts DESC) = 1
)
SELECT s.store_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month, count(*) AS payments,
  CAST(sum(p.amount) AS DECIMAL(15,2)) AS revenue, count(DISTINCT p.customer_id) AS customers
FROM p LEFT JOIN staff s USING (staff_id) GROUP BY ALL
