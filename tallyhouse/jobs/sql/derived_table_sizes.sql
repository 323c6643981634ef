SELECT 'stg_customers_enriched' AS product, count(*) AS row_count FROM $stg_customers_enriched
UNION ALL SELECT 'stg_orders_enriched', count(*) FROM $stg_orders_enriched
UNION ALL SELECT 'customer_orders', count(*) FROM $customer_orders
UNION ALL SELECT 'customer_segments', count(*) FROM $customer_segments
UNION ALL SELECT 'order_summary', count(*) FROM $order_summary
UNION ALL SELECT 'customer_lifetime_value', count(*) FROM $customer_lifetime_value
UNION ALL SELECT 'enriched_web_sessions', count(*) FROM $enriched_web_sessions
UNION ALL SELECT 'customer_scoring_report', count(*) FROM $customer_scoring_report
