WITH counted AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, ifnull(cents, 0) AS paid,
        (SELECT count(*) FROM raw_customers WHERE customer_id = o.customer_id) AS accounts,
        greatest((SELECT count(*) FROM customer_demographics WHERE customer_id = o.customer_id), 1)
            AS persons
    FROM $orders_in_cents o
)
SELECT order_month,
    sum(paid) AS summary_revenue,
    sum(if(accounts = 0, paid, 0)) AS unmatched_revenue,
    sum(paid * greatest(accounts - 1, 0)) AS customer_repeat_revenue,
    sum(paid * accounts * (persons - 1)) AS demographics_repeat_revenue,
    sum(paid * accounts * persons) AS clv_revenue
FROM counted
GROUP BY ALL
