-- Monthly payments, takings and refunds per staff member.
WITH p AS (
  SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC, extract_ts DESC) = 1
), per AS (
  SELECT staff_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS payments,
    CAST(sum(amount) AS DECIMAL(15,2)) AS takings, count(*) FILTER (WHERE amount < 0) AS refunds
  FROM p GROUP BY ALL
)
SELECT per.staff_id, per.month, s.first_name, s.last_name, per.payments, per.takings, per.refunds
FROM per LEFT JOIN staff s USING (staff_id)
