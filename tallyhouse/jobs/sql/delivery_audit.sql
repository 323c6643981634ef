WITH sent AS (
    SELECT 'raw_customers' AS source, arrived_at, customer_id, min(arrived_at)
        OVER (PARTITION BY customer_id, first_name, last_name, email, created_at) AS first_sent
    FROM arriving_customers
    UNION ALL SELECT 'raw_orders', arrived_at, customer_id, min(arrived_at)
        OVER (PARTITION BY order_id, customer_id, order_date, amount, status)
    FROM arriving_orders
    UNION ALL SELECT 'web_events', arrived_at, customer_id, min(arrived_at)
        OVER (PARTITION BY event_id, customer_id, event_type, page_url, event_timestamp)
    FROM arriving_web_events
),
counted AS (
    SELECT source, arrived_at, count(*) AS row_count,
        count(*) FILTER (arrived_at > first_sent) AS resent_rows,
        count(*) FILTER (arrived_at < debut) AS early_rows
    FROM sent LEFT JOIN (
        SELECT customer_id, min(arrived_at) AS debut FROM arriving_customers GROUP BY ALL
    ) USING (customer_id)
    GROUP BY ALL
),
announced AS (
    SELECT lower(source) AS source, arrived_at, count(*) AS notices FROM source_arrivals GROUP BY 1, 2
)
SELECT source, arrived_at, coalesce(notices, 0) AS notices, coalesce(row_count, 0) AS row_count,
    coalesce(resent_rows, 0) AS resent_rows, coalesce(early_rows, 0) AS early_rows
FROM announced FULL JOIN counted USING (source, arrived_at)
