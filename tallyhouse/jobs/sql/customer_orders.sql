SELECT account.*,
    count(order_id) AS total_orders,
    sum(ifnull(order_amount, 0)) AS total_revenue,
    sum(ifnull(order_amount, 0))::DOUBLE / greatest(count(order_amount), 1) AS avg_order_value,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM $stg_customers_enriched account
LEFT JOIN $stg_orders sale USING (customer_id)
GROUP BY ALL
