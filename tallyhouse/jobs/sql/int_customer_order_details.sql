SELECT account.*, person.* EXCLUDE (customer_id, gender), sale.* EXCLUDE (customer_id),
    date_diff('day', signup_date, order_date) AS days_from_signup_to_order
FROM $stg_orders sale
JOIN $stg_customers account ON account.customer_id = sale.customer_id
LEFT JOIN $stg_customer_demographics person ON person.customer_id = sale.customer_id
