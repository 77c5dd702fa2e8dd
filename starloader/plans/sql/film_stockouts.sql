WITH latest AS (
  SELECT inventory_id, rental_date, return_date, (SELECT max(extract_ts) FROM rental) AS now FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, extract_ts DESC) = 1
), known AS (
  SELECT * FROM latest WHERE rental_date < now
), taken AS (
  SELECT film_id, store_id, inventory_id, rental_date AS a, now, coalesce(return_date, (
    SELECT min(n.rental_date) FROM known n WHERE n.inventory_id = k.inventory_id AND n.rental_date > k.rental_date), 'infinity') AS b
  FROM known k JOIN inventory USING (inventory_id)
), copy AS (
  SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY ALL
), span AS (
  SELECT film_id, store_id, now, t AS a, lead(t) OVER (PARTITION BY film_id, store_id ORDER BY t) AS b
  FROM (SELECT film_id, store_id, now, a AS t FROM taken UNION SELECT film_id, store_id, now, b FROM taken
        UNION SELECT film_id, store_id, now, now FROM taken)
), empty AS (
  SELECT s.* FROM span s JOIN copy c USING (film_id, store_id)
  WHERE c.copies = (SELECT count(DISTINCT inventory_id) FROM taken t
                    WHERE t.film_id = s.film_id AND t.store_id = s.store_id AND t.a <= s.a AND t.b > s.a)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY film_id, store_id ORDER BY a) AS n
  FROM (SELECT *, lag(b) OVER (PARTITION BY film_id, store_id ORDER BY a) IS DISTINCT FROM a AS starts FROM empty)
), stockout AS (
  SELECT film_id, store_id, min(a) AS a, max(b) AS b, any_value(now) AS now FROM numbered GROUP BY film_id, store_id, n
)
SELECT film_id, store_id, copies, count(a) AS stockouts,
       coalesce(sum(epoch_us(least(b, now)) - epoch_us(a)), 0) / 86400000000.0 AS days_out, max(a) FILTER (WHERE b > now) AS out_since
FROM copy LEFT JOIN stockout USING (film_id, store_id) GROUP BY film_id, store_id, copies
