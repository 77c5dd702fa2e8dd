WITH snap AS (
  SELECT film_id, extract_ts, rental_rate,
         row_number() OVER (PARTITION BY film_id, extract_ts ORDER BY last_update DESC NULLS LAST) AS n
  FROM film WHERE film_id IS NOT NULL
), marked AS (
  SELECT *, lag(extract_ts) OVER w IS NULL OR rental_rate IS DISTINCT FROM lag(rental_rate) OVER w AS starts
  FROM snap WHERE n = 1 WINDOW w AS (PARTITION BY film_id ORDER BY extract_ts)
), period AS (
  SELECT film_id, extract_ts AS period_start, lead(extract_ts) OVER w AS period_end, rental_rate::DECIMAL(5,2) AS rental_rate,
         (rental_rate - lag(rental_rate) OVER w)::DECIMAL(6,2) AS rate_change
  FROM marked WHERE starts WINDOW w AS (PARTITION BY film_id ORDER BY extract_ts)
), latest AS (
  SELECT rental_date, inventory_id FROM rental WHERE rental_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC NULLS LAST, extract_ts DESC) = 1
), rented AS (
  SELECT i.film_id, r.rental_date FROM latest r JOIN (SELECT inventory_id, max_by(film_id, last_update) AS film_id
                                                      FROM inventory GROUP BY 1) i USING (inventory_id)
)
SELECT film_id, period_start, period_end, rental_rate, rate_change, rentals, CASE WHEN days > 0 THEN rentals / days END AS rentals_per_day
FROM (
  SELECT p.*, (SELECT count(*) FROM rented r WHERE r.film_id = p.film_id AND r.rental_date >= p.period_start
               AND (p.period_end IS NULL OR r.rental_date < p.period_end)) AS rentals,
         epoch_us(coalesce(period_end, (SELECT max(extract_ts) FROM rental)) - period_start) / 86400000000.0 AS days
  FROM period p
)
