SELECT 'raw_orders' AS table_name, 'amount' AS column_name, order_id AS row_id,
    amount AS raw_number, NULL::VARCHAR AS raw_text
FROM $orders_in_cents WHERE amount IS NOT NULL AND cents IS NULL
UNION ALL
SELECT 'customer_demographics', 'household_income', customer_id, household_income, NULL
FROM customer_demographics WHERE household_income NOT BETWEEN -99999999 AND 99999999
UNION ALL
SELECT 'web_events', 'event_timestamp', event_id, NULL, event_timestamp
FROM $events_with_time WHERE event_timestamp IS NOT NULL AND happened IS NULL
