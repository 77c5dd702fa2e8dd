-- Sequence keys 1..N in order of first extract, then customer_id.
WITH f AS (SELECT customer_id, min(extract_ts) AS first_extract_ts FROM patron WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT customer_id, CAST(row_number() OVER (ORDER BY first_extract_ts, customer_id) AS BIGINT) AS customer_key, first_extract_ts FROM f
