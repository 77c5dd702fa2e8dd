-- Customers active each month by the month they joined, with cohort sizes.
WITH c AS (
  SELECT customer_id, CAST(date_trunc('month', create_date) AS DATE) AS cohort_month FROM patron
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extract_ts DESC, last_update DESC) = 1
), r AS (
  SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, extract_ts DESC) = 1
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL),
act AS (
  SELECT c.cohort_month, CAST(date_trunc('month', r.rental_date) AS DATE) AS activity_month, count(DISTINCT r.customer_id) AS active_customers
  FROM r JOIN c USING (customer_id) GROUP BY ALL
)
SELECT act.cohort_month, act.activity_month, act.active_customers, sizes.cohort_size FROM act JOIN sizes USING (cohort_month)
