SELECT *,
    ['no_purchases', 'low_value', 'medium_value', 'high_value'][
        1 + len([bar FOR bar IN [0.01, 200, 500] IF total_revenue >= bar])
    ] AS customer_segment,
    ['inactive', 'occasional', 'frequent'][1 + len([bar FOR bar IN [1, 3] IF total_orders >= bar])]
        AS purchase_frequency
FROM $customer_orders
