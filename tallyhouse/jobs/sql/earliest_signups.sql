SELECT customer_id, min(created_at) AS signup_date
FROM raw_customers
WHERE customer_id IS NOT NULL
GROUP BY ALL
