SELECT 'product_catalog' AS table_name, count(*) AS row_count FROM product_catalog
UNION ALL SELECT 'web_events', count(*) FROM web_events
UNION ALL SELECT 'customer_demographics', count(*) FROM customer_demographics
