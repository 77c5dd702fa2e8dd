-- Email addresses shared by more than one customer, ignoring case and surrounding white space.
WITH c AS (
  SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm FROM patron
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extract_ts DESC, last_update DESC) = 1
)
SELECT email_norm, count(*) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM c WHERE email_norm IS NOT NULL AND email_norm <> '' GROUP BY email_norm HAVING count(*) > 1
