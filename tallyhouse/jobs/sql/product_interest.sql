SELECT product_id, category,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
    count(DISTINCT customer_id) AS visitors,
    rank() OVER (PARTITION BY category ORDER BY add_to_carts DESC) AS category_rank
FROM (SELECT DISTINCT product_id, category FROM product_catalog WHERE product_id IS NOT NULL)
LEFT JOIN $product_events USING (product_id)
GROUP BY product_id, category
