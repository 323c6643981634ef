SELECT * FROM $events_with_time WHERE customer_id IS NOT NULL AND happened IS NOT NULL
