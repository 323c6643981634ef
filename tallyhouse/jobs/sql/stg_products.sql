SELECT * RENAME (name AS product_name) FROM product_catalog
