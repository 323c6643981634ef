WITH first_load AS (SELECT DISTINCT * FROM $stg_customers WHERE customer_id IS NOT NULL),
second_load AS (SELECT DISTINCT * FROM $load_customers_csv WHERE customer_id IS NOT NULL)
SELECT *, DATE '2025-12-31' AS valid_from, DATE '2026-01-01' AS valid_to,
    if(customer_id IN (SELECT customer_id FROM second_load), 'changed', 'removed') AS end_reason
FROM (FROM first_load EXCEPT FROM second_load)
UNION ALL SELECT *, DATE '2025-12-31', NULL, NULL FROM (FROM first_load INTERSECT FROM second_load)
UNION ALL SELECT *, DATE '2026-01-01', NULL, NULL FROM (FROM second_load EXCEPT FROM first_load)
