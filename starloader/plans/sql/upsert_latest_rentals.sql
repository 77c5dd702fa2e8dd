-- The rental table after upserting every batch: each rental's row of greatest last_update.
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM rental
WHERE rental_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, extract_ts DESC) = 1
