SELECT customer_id,
    greatest(0, sum(cents) FILTER (order_date BETWEEN DATE '2025-07-01' AND DATE '2025-09-30'))
        AS previous_spend,
    greatest(0, sum(cents) FILTER (order_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'))
        AS actual_spend
FROM $orders_in_cents
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING min(order_date) < DATE '2025-10-01'
