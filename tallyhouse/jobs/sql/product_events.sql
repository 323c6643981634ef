SELECT *
FROM $events_with_time
JOIN (SELECT DISTINCT product_id FROM product_catalog)
    ON regexp_extract(page_url, '^[^?#]*') = '/products/' || product_id
WHERE event_type IN ('page_view', 'add_to_cart')
