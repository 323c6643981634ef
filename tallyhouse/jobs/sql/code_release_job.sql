-- Counting shipped orders as completed gives what the old code gives for orders so relabelled.
WITH relabelled AS (
    SELECT * REPLACE (if(status = 'shipped', 'completed', status) AS status) FROM raw_orders
),
grown AS (FROM raw_orders WHERE amount >= 250 AND amount < 300),
changes (product, code_changed, rebuilt, changed_rows) AS (
    SELECT 'stg_orders_enriched', true, true, count(*) FROM grown
    UNION ALL SELECT 'order_summary', false, true, count(*)
    FROM (SELECT DISTINCT order_date FROM grown)
    UNION ALL SELECT 'int_order_patterns', true, true, count(*) FROM (
        (WITH raw_orders AS (FROM relabelled) FROM $int_order_patterns)
        EXCEPT ALL FROM $int_order_patterns)
    UNION ALL SELECT 'int_customer_scoring', false, false, count(*) FROM (
        (WITH raw_orders AS (FROM relabelled) FROM $int_customer_scoring)
        EXCEPT ALL FROM $int_customer_scoring)
    UNION ALL SELECT 'customer_lifetime_value', false, true, count(*) FROM (
        (WITH raw_orders AS (FROM relabelled) FROM $customer_lifetime_value)
        EXCEPT ALL FROM $customer_lifetime_value)
    UNION ALL SELECT 'customer_scoring_report', false, true, count(*) FROM (
        (WITH raw_orders AS (FROM relabelled) FROM $customer_scoring_report)
        EXCEPT ALL FROM $customer_scoring_report)
)
SELECT product, coalesce(code_changed, false) AS code_changed, coalesce(rebuilt, false) AS rebuilt,
    row_count, coalesce(changed_rows, 0) AS changed_rows
FROM $product_sizes LEFT JOIN changes USING (product)
