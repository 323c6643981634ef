SELECT * EXCLUDE (amount, status, cents), cents AS order_amount, status AS order_status
FROM $orders_in_cents
