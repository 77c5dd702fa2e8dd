-- Rentals matched with their payments, and payments naming unknown rentals.
WITH p AS (
  SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC, extract_ts DESC) = 1
), paid AS (SELECT rental_id, count(*) AS payments, sum(amount) AS paid_amount FROM p WHERE rental_id IS NOT NULL GROUP BY ALL),
known AS (SELECT DISTINCT rental_id FROM rental WHERE rental_id IS NOT NULL)
SELECT coalesce(k.rental_id, paid.rental_id) AS rental_id,
  CASE WHEN k.rental_id IS NULL THEN 'payment_without_rental' WHEN paid.rental_id IS NULL THEN 'unpaid' ELSE 'paid' END AS status,
  CAST(coalesce(paid.payments, 0) AS BIGINT) AS payments, CAST(coalesce(paid.paid_amount, 0) AS DECIMAL(15,2)) AS paid_amount
FROM known k FULL OUTER JOIN paid USING (rental_id)
