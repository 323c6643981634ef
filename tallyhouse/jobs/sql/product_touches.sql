SELECT DISTINCT customer_id, product_id, happened < TIMESTAMP '2025-10-01' AS earlier
FROM $product_events
WHERE customer_id IS NOT NULL AND happened IS NOT NULL
