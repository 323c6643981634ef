WITH stored AS (
    SELECT * FROM $derived_table_sizes
    UNION ALL SELECT * FROM $load_external_sources
    UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers
    UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
),
unstored (product, row_count) AS (
    SELECT 'stg_customers', count(*) FROM raw_customers
    UNION ALL SELECT 'stg_orders', count(*) FROM raw_orders
    UNION ALL SELECT 'stg_products', count(*) FROM product_catalog
    UNION ALL SELECT 'stg_web_events', count(*) FROM web_events
    UNION ALL SELECT 'stg_customer_demographics', count(*) FROM customer_demographics
    UNION ALL SELECT 'stg_customer_web_activity', count(*) FROM $enriched_web_sessions
    UNION ALL SELECT 'int_customer_order_details', count(*) FROM $int_customer_order_details
    UNION ALL SELECT 'int_order_patterns', count(*) FROM $int_order_patterns
    UNION ALL SELECT 'int_customer_scoring', count(*) FROM $int_customer_scoring
)
SELECT product, 'table' AS kind, row_count FROM stored
UNION ALL SELECT product, 'view', row_count FROM unstored
