-- Rental rows delivered more than once with every column equal, with their copy counts.
SELECT rental_id, extract_ts, rental_date, inventory_id, customer_id, return_date, staff_id, last_update, count(*) AS copies
FROM rental GROUP BY ALL HAVING count(*) > 1
