WITH merged AS $upsert_orders, changed AS $orders_changed_by_merge
SELECT *, EXISTS (FROM changed WHERE customer_id = mart.customer_id) AS refreshed
FROM (WITH raw_orders AS (FROM merged) SELECT * FROM $customer_lifetime_value) mart
