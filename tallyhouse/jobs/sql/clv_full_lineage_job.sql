WITH raw_customers AS $load_customers_csv, raw_orders AS $load_orders_csv
SELECT * FROM $customer_lifetime_value
