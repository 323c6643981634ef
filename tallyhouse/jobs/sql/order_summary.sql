SELECT order_date,
    count(DISTINCT customer_id) AS unique_customers,
    count(*) FILTER (order_id IS NOT NULL) AS total_orders,
    sum(cents) AS daily_revenue,
    sum(cents)::DOUBLE / count(cents) AS avg_order_value,
    count(*) FILTER (status = 'completed') AS completed_orders,
    count(*) FILTER (status = 'pending') AS pending_orders,
    count(*) FILTER (status = 'shipped') AS shipped_orders,
    count(*) FILTER (amount >= 300) AS large_orders,
    count(*) FILTER (amount >= 100 AND amount < 300) AS medium_orders,
    count(*) FILTER (amount < 100 OR amount IS NULL) AS small_orders
FROM $orders_in_cents
GROUP BY ALL
