SELECT customer_id, first_name, last_name, email, signup_date,
    count(*) FILTER (order_id IS NOT NULL) AS order_count,
    sum(order_amount) AS total_spent,
    total_spent::DOUBLE / count(order_amount) AS avg_order_amount,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    date_diff('day', first_order_date, last_order_date) AS order_span_days,
    count(*) FILTER (order_status = 'completed') AS completed_orders,
    sum(if(order_status = 'completed', order_amount, 0)) AS completed_revenue
FROM $int_customer_order_details
GROUP BY 1, 2, 3, 4, 5
