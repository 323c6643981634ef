WITH sales AS (
    SELECT customer_id, count(order_id) AS placed, sum(cents) AS paid,
        max(order_date) AS last_order_date
    FROM $orders_in_cents
    GROUP BY ALL
),
best AS (SELECT customer_id, max(clv_score) AS clv_score FROM $customer_lifetime_value GROUP BY ALL)
SELECT customer_id, signup_date, country, age_group,
    ifnull(placed, 0) AS total_orders, ifnull(paid, 0) AS total_revenue, last_order_date,
    ifnull(event_count, 0) AS event_count, session_end AS last_seen_at,
    ifnull(converted, false) AS converted, clv_score
FROM $earliest_signups
LEFT JOIN $agreed_demographics USING (customer_id)
LEFT JOIN sales USING (customer_id)
LEFT JOIN $enriched_web_sessions USING (customer_id)
LEFT JOIN best USING (customer_id)
