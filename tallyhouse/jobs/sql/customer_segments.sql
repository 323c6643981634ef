SELECT * EXCLUDE (signup_date, days_since_signup, email_domain, first_order_date, last_order_date)
FROM $customer_orders_with_segments
