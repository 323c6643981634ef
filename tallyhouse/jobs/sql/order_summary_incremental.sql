WITH merged AS $upsert_orders, changed AS $orders_changed_by_merge
SELECT *, EXISTS (FROM changed WHERE order_date IS NOT DISTINCT FROM mart.order_date) AS refreshed
FROM (WITH raw_orders AS (FROM merged) SELECT * FROM $order_summary) mart
