-- The twenty customers with the greatest net payments, ties kept.
WITH p AS (
  SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC, extract_ts DESC) = 1
), c AS (SELECT customer_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(15,2)) AS revenue FROM p GROUP BY ALL),
k AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS customer_rank FROM c)
SELECT customer_id, payments, revenue, customer_rank FROM k WHERE customer_rank <= 20
