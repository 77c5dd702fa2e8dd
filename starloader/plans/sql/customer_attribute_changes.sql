-- Per extract and tracked attribute: customers whose value changed since the previous extract.
WITH e AS (SELECT extract_ts, row_number() OVER (ORDER BY extract_ts) AS idx FROM (SELECT DISTINCT extract_ts FROM patron)),
kept AS (
  SELECT p.*, e.idx FROM patron p JOIN e USING (extract_ts) QUALIFY row_number() OVER (PARTITION BY customer_id, extract_ts ORDER BY last_update DESC,
    store_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
    address_id DESC NULLS LAST, active DESC NULLS LAST, create_date DESC NULLS LAST) = 1
), pairs AS (SELECT c.extract_ts, c.store_id AS c1, p.store_id AS p1, c.first_name AS c2, p.first_name AS p2, c.last_name AS c3,
    p.last_name AS p3, c.email AS c4, p.email AS p4, c.address_id AS c5, p.address_id AS p5, c.active AS c6, p.active AS p6,
    c.create_date AS c7, p.create_date AS p7
  FROM kept c JOIN kept p ON p.customer_id = c.customer_id AND p.idx = c.idx - 1)
SELECT extract_ts, 'store_id' AS attribute, count(*) FILTER (WHERE c1 IS DISTINCT FROM p1) AS changed_customers FROM pairs GROUP BY 1
UNION ALL SELECT extract_ts, 'first_name', count(*) FILTER (WHERE c2 IS DISTINCT FROM p2) FROM pairs GROUP BY 1
UNION ALL SELECT extract_ts, 'last_name', count(*) FILTER (WHERE c3 IS DISTINCT FROM p3) FROM pairs GROUP BY 1
UNION ALL SELECT extract_ts, 'email', count(*) FILTER (WHERE c4 IS DISTINCT FROM p4) FROM pairs GROUP BY 1
UNION ALL SELECT extract_ts, 'address_id', count(*) FILTER (WHERE c5 IS DISTINCT FROM p5) FROM pairs GROUP BY 1
UNION ALL SELECT extract_ts, 'active', count(*) FILTER (WHERE c6 IS DISTINCT FROM p6) FROM pairs GROUP BY 1
UNION ALL SELECT extract_ts, 'create_date', count(*) FILTER (WHERE c7 IS DISTINCT FROM p7) FROM pairs GROUP BY 1
