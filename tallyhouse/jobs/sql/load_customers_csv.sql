SELECT * EXCLUDE (line_id) FROM $exported_customers
