-- Per extract: ids that first arrived in it, and how many came later than due.
WITH rx AS (SELECT DISTINCT extract_ts FROM rental), px AS (SELECT DISTINCT extract_ts FROM payment),
r AS (
  SELECT rental_id, min(extract_ts) AS first_extract, min(rental_date) AS ev FROM rental WHERE rental_id IS NOT NULL GROUP BY ALL
), p AS (
  SELECT payment_id, min(extract_ts) AS first_extract, min(payment_date) AS ev FROM payment WHERE payment_id IS NOT NULL GROUP BY ALL
), rd AS (SELECT first_extract, (SELECT min(extract_ts) FROM rx WHERE rx.extract_ts > r.ev) AS due FROM r),
pd AS (SELECT first_extract, (SELECT min(extract_ts) FROM px WHERE px.extract_ts > p.ev) AS due FROM p)
SELECT 'rental' AS table_name, rx.extract_ts,
  (SELECT count(*) FROM rd WHERE rd.first_extract = rx.extract_ts) AS arrived,
  (SELECT count(*) FROM rd WHERE rd.first_extract = rx.extract_ts AND rd.first_extract > rd.due) AS late FROM rx
UNION ALL
SELECT 'payment', px.extract_ts,
  (SELECT count(*) FROM pd WHERE pd.first_extract = px.extract_ts),
  (SELECT count(*) FROM pd WHERE pd.first_extract = px.extract_ts AND pd.first_extract > pd.due) FROM px
