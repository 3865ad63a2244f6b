-- Normalised emails carried by two or more distinct customer ids.
WITH n AS (SELECT lower(trim(email, ' ')) AS email, customer_id, created_at FROM raw_customers WHERE email IS NOT NULL)
SELECT email, COUNT(DISTINCT customer_id)::BIGINT AS customer_count,
       list_sort(list_distinct(list(customer_id))) AS customer_ids, MIN(created_at) AS earliest_created_at
FROM n GROUP BY email HAVING COUNT(DISTINCT customer_id) >= 2
