WITH ids (table_name, id, customer) AS (
    SELECT 'raw_customers', customer_id, NULL FROM raw_customers
    UNION ALL SELECT 'raw_orders', order_id, customer_id FROM raw_orders
    UNION ALL SELECT 'customer_demographics', customer_id, customer_id FROM customer_demographics
    UNION ALL SELECT 'product_catalog', product_id, NULL FROM product_catalog
    UNION ALL SELECT 'web_events', event_id, customer_id FROM web_events
),
tallies AS (
    SELECT name, count(table_name) AS total_rows, count(id) AS keyed, count(DISTINCT id) AS keys,
        count(customer) FILTER (NOT EXISTS (FROM raw_customers WHERE customer_id = customer))
            AS strangers
    FROM unnest([
        'raw_customers', 'raw_orders', 'customer_demographics', 'product_catalog', 'web_events'
    ]) AS sources (name)
    LEFT JOIN ids ON table_name = name
    GROUP BY name
)
SELECT name AS table_name, 'null_key' AS check_name, total_rows - keyed AS failing_rows, total_rows
FROM tallies
UNION ALL SELECT name, 'repeated_key', keyed - keys, total_rows FROM tallies
UNION ALL
SELECT name, 'unknown_customer', strangers, total_rows FROM tallies
WHERE name NOT IN ('raw_customers', 'product_catalog')
UNION ALL
SELECT 'raw_orders', 'other_status',
    count(*) - count(*) FILTER (status IN ('completed', 'pending', 'shipped')), count(*)
FROM raw_orders
UNION ALL
SELECT 'raw_orders', 'before_signup',
    count(*) FILTER (
        order_date < (SELECT min(created_at) FROM raw_customers WHERE customer_id = o.customer_id)
    ),
    count(*)
FROM raw_orders o
UNION ALL
SELECT 'web_events', 'other_event_type',
    count(*) - count(*) FILTER (event_type IN ('page_view', 'add_to_cart', 'purchase')), count(*)
FROM web_events
