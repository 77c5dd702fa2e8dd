-- Landed files mapped to the raw table they load, NULL outside the allow-list.
SELECT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS file_name,
  CASE regexp_extract(file_path, '([^/]*)$', 1) WHEN 'customer.csv.gz' THEN 'customer' WHEN 'film.csv.gz' THEN 'film'
    WHEN 'rental.csv.gz' THEN 'rental' WHEN 'payment.csv.gz' THEN 'payment' END AS target_table,
  count(*) FILTER (WHERE record_no > 0) AS records
FROM landing_record GROUP BY file_path
