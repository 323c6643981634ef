(SELECT * FROM raw_orders EXCEPT ALL SELECT * FROM $upsert_orders)
UNION ALL
(SELECT * FROM $upsert_orders EXCEPT ALL SELECT * FROM raw_orders)
