-- Per extract: rows, and rows behind the greatest earlier rental_date minus 30 days.
WITH b AS (SELECT extract_ts, count(*) AS row_count, max(rental_date) AS mx FROM rental GROUP BY extract_ts),
w AS (SELECT extract_ts, row_count, max(mx) OVER (ORDER BY extract_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 DAY AS wm FROM b)
SELECT w.extract_ts, w.row_count, (SELECT count(*) FROM rental r WHERE r.extract_ts = w.extract_ts AND r.rental_date < w.wm) AS late_rows FROM w
