WITH winners AS (
    SELECT * EXCLUDE (line_id) FROM $exported_orders
    WHERE order_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY order_id)
)
SELECT * FROM winners
UNION ALL SELECT * FROM raw_orders ANTI JOIN winners USING (order_id)
