-- Whole years of membership since create_date as of 2025-01-01.
WITH c AS (
  SELECT customer_id, create_date FROM patron
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extract_ts DESC, last_update DESC) = 1
)
SELECT customer_id, create_date, CAST(date_sub('year', CAST(create_date AS DATE), DATE '2025-01-01') AS INTEGER) AS tenure_years FROM c
