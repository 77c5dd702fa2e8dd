-- Rental rows changed since the high-water mark of last_update left by extracts up to 2024-07-01 02:00.
SELECT rental_id, extract_ts, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM rental
WHERE last_update > (SELECT max(last_update) FROM rental WHERE extract_ts <= TIMESTAMP '2024-07-01 02:00:00')
