-- Integer yyyyMMdd date keys of payment dates and the dates parsed back.
WITH p AS (SELECT DISTINCT payment_id, payment_date FROM payment)
SELECT payment_id, CAST(strftime(payment_date, '%Y%m%d') AS INTEGER) AS date_key,
  CAST(strptime(strftime(payment_date, '%Y%m%d'), '%Y%m%d') AS DATE) AS payment_day
FROM p
