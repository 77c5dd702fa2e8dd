-- Per extract: customers new, returned, changed, unchanged and deleted against the previous extract.
WITH e AS (SELECT extract_ts, row_number() OVER (ORDER BY extract_ts) AS idx FROM (SELECT DISTINCT extract_ts FROM patron)),
kept AS (
  SELECT p.*, e.idx FROM patron p JOIN e USING (extract_ts) QUALIFY row_number() OVER (PARTITION BY customer_id, extract_ts ORDER BY last_update DESC,
    store_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
    address_id DESC NULLS LAST, active DESC NULLS LAST, create_date DESC NULLS LAST) = 1
), l AS (
  SELECT *, lag(idx) OVER w AS pidx, lead(idx) OVER w AS nidx,
    lag(struct_pack(store_id, first_name, last_name, email, address_id, active, create_date)) OVER w AS p
  FROM kept WINDOW w AS (PARTITION BY customer_id ORDER BY idx)
), f AS (
  SELECT *, (p.store_id IS DISTINCT FROM store_id OR p.first_name IS DISTINCT FROM first_name OR p.last_name IS DISTINCT FROM last_name
    OR p.email IS DISTINCT FROM email OR p.address_id IS DISTINCT FROM address_id OR p.active IS DISTINCT FROM active
    OR p.create_date IS DISTINCT FROM create_date) AS differs FROM l
)
SELECT e.extract_ts,
  (SELECT count(*) FROM f WHERE f.idx = e.idx AND f.pidx IS NULL) AS new_customers,
  (SELECT count(*) FROM f WHERE f.idx = e.idx AND f.pidx < e.idx - 1) AS returned,
  (SELECT count(*) FROM f WHERE f.idx = e.idx AND f.pidx = e.idx - 1 AND f.differs) AS changed,
  (SELECT count(*) FROM f WHERE f.idx = e.idx AND f.pidx = e.idx - 1 AND NOT f.differs) AS unchanged,
  (SELECT count(*) FROM f WHERE f.idx = e.idx - 1 AND (f.nidx IS NULL OR f.nidx > e.idx)) AS deleted
FROM e WHERE e.idx > 1
