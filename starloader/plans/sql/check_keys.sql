-- NULL or repeated declared key values per source table and extract.
WITH v AS (
  SELECT 'patron' AS table_name, extract_ts, customer_id AS key_value, count(*) AS occurrences, count(DISTINCT patron) AS distinct_rows FROM patron GROUP BY ALL
  UNION ALL SELECT 'film', extract_ts, film_id, count(*), count(DISTINCT film) FROM film GROUP BY ALL
  UNION ALL SELECT 'rental', extract_ts, rental_id, count(*), count(DISTINCT rental) FROM rental GROUP BY ALL
  UNION ALL SELECT 'payment', extract_ts, payment_id, count(*), count(DISTINCT payment) FROM payment GROUP BY ALL
  UNION ALL SELECT 'inventory', CAST(NULL AS TIMESTAMP), inventory_id, count(*), count(DISTINCT inventory) FROM inventory GROUP BY ALL
)
SELECT table_name, extract_ts, key_value, occurrences, distinct_rows FROM v WHERE key_value IS NULL OR occurrences > 1
