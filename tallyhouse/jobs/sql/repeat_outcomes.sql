SELECT customer_id, DATE '2025-10-01' - max(order_date) AS recency_days,
    EXISTS (
        FROM raw_orders
        WHERE customer_id = past.customer_id
            AND order_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
    ) AS ordered_again
FROM raw_orders past
WHERE customer_id IS NOT NULL AND order_date < DATE '2025-10-01'
GROUP BY customer_id
