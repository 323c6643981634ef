WITH timed AS $timed_customer_events
SELECT event_id, customer_id, page_url, happened AS added_at
FROM timed cart
WHERE event_type = 'add_to_cart' AND NOT EXISTS (
    FROM timed
    WHERE customer_id = cart.customer_id AND event_type = 'purchase'
        AND happened BETWEEN cart.happened AND cart.happened + INTERVAL 1 HOUR
)
