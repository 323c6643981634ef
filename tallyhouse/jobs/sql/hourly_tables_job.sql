SELECT 'stg_orders_enriched' AS table_name, count(*) AS row_count, sum(order_amount) AS revenue
FROM $stg_orders_enriched
UNION ALL SELECT 'stg_customers_enriched', count(*), NULL FROM $stg_customers_enriched
UNION ALL SELECT 'customer_orders', count(*), sum(total_revenue) FROM $customer_orders
UNION ALL SELECT 'customer_segments', count(*), sum(total_revenue) FROM $customer_segments
UNION ALL SELECT 'order_summary', count(*), sum(daily_revenue) FROM $order_summary
UNION ALL SELECT 'customer_lifetime_value', count(*), sum(total_spent) FROM $customer_lifetime_value
