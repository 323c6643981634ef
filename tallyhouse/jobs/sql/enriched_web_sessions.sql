SELECT customer_id, min(happened) AS session_start, max(happened) AS session_end,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    purchases > 0 AS converted
FROM $events_with_time
GROUP BY customer_id
