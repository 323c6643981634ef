WITH raw_customers AS $load_customers_csv SELECT * FROM $customer_lifetime_value
