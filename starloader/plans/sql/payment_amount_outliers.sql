-- Refunds, and payments more than three population standard deviations above the mean amount.
WITH p AS (
  SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC, extract_ts DESC) = 1
), s AS (SELECT avg(CAST(amount AS DOUBLE)) AS m, stddev_pop(CAST(amount AS DOUBLE)) AS sd FROM p)
SELECT payment_id, customer_id, amount,
  CASE WHEN amount < 0 THEN 'negative' ELSE 'high' END AS reason
FROM p, s WHERE amount < 0 OR CAST(amount AS DOUBLE) > s.m + 3 * s.sd
