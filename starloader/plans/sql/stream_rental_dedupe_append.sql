-- Each rental once, from the earliest extract holding it (that extract's row of greatest last_update).
SELECT rental_id, extract_ts, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM rental
WHERE rental_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY extract_ts, last_update DESC) = 1
