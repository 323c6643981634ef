SELECT customer_id, count(*) AS order_rows, sum(ifnull(cents, 0)) AS total_spent,
    DATE '2026-01-01' - max(order_date) AS recency_days
FROM $orders_in_cents
WHERE customer_id IS NOT NULL AND order_date < DATE '2026-01-01'
GROUP BY customer_id
