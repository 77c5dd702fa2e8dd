-- Daily payments and revenue per store of the staff member, each payment once.
WITH p AS (
  SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC, extract_ts DESC) = 1
)
SELECT s.store_id, CAST(p.payment_date AS DATE) AS day, count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(15,2)) AS revenue
FROM p LEFT JOIN staff s USING (staff_id) GROUP BY ALL
