-- Customers changed since the immediately previous extract, under strict and NULL-safe comparison.
WITH e AS (SELECT extract_ts, row_number() OVER (ORDER BY extract_ts) AS idx FROM (SELECT DISTINCT extract_ts FROM patron)),
kept AS (
  SELECT p.*, e.idx FROM patron p JOIN e USING (extract_ts) QUALIFY row_number() OVER (PARTITION BY customer_id, extract_ts ORDER BY last_update DESC,
    store_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
    address_id DESC NULLS LAST, active DESC NULLS LAST, create_date DESC NULLS LAST) = 1
)
SELECT c.customer_id, c.extract_ts, p.extract_ts AS prev_extract_ts,
  coalesce(c.store_id <> p.store_id OR c.first_name <> p.first_name OR c.last_name <> p.last_name OR c.email <> p.email
    OR c.address_id <> p.address_id OR c.active <> p.active OR c.create_date <> p.create_date, false) AS changed_strict,
  (c.store_id IS DISTINCT FROM p.store_id OR c.first_name IS DISTINCT FROM p.first_name OR c.last_name IS DISTINCT FROM p.last_name
    OR c.email IS DISTINCT FROM p.email OR c.address_id IS DISTINCT FROM p.address_id OR c.active IS DISTINCT FROM p.active
    OR c.create_date IS DISTINCT FROM p.create_date) AS changed_null_safe
FROM kept c JOIN kept p ON p.customer_id = c.customer_id AND p.idx = c.idx - 1
