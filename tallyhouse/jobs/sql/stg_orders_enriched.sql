SELECT * EXCLUDE (amount, status, cents), cents AS order_amount, status AS order_status,
    date_diff('day', order_date, DATE '2026-01-01') AS days_since_order,
    if(amount >= 100, if(amount >= 300, 'large', 'medium'), 'small') AS order_size_category
FROM $orders_in_cents
