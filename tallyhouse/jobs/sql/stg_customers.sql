SELECT * RENAME (created_at AS signup_date) FROM raw_customers
