WITH month_ends AS (
    SELECT last_day(start) AS month_end
    FROM range(DATE '2023-12-01', DATE '2026-01-01', INTERVAL 1 MONTH) AS _ (start)
),
patterns AS (
    SELECT month_end, (customer_id, first_name, last_name, email, signup_date) AS person,
        count(order_id) AS order_count, sum(order_amount) AS total_spent,
        count(*) FILTER (order_status = 'completed') AS completed_orders
    FROM $int_customer_order_details JOIN month_ends ON order_date <= month_end
    GROUP BY ALL
),
moves AS (
    SELECT month_end, clv_tier,
        lag(clv_tier, 1, 'none') OVER (PARTITION BY person ORDER BY month_end) AS previous_tier
    FROM $scored_patterns
)
SELECT month_end, previous_tier, clv_tier, count(*) AS customer_count
FROM moves
WHERE month_end >= DATE '2024-01-31'
GROUP BY ALL
