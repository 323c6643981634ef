WITH spans AS (
    SELECT span_end, span_end - order_date < 7 AS recent, order_id, customer_id, cents
    FROM (SELECT DISTINCT order_date AS span_end FROM raw_orders)
    JOIN $orders_in_cents ON order_date BETWEEN span_end - 27 AND span_end
)
SELECT span_end AS order_date,
    sum(ifnull(cents, 0)) FILTER (recent) AS revenue_7d,
    sum(ifnull(cents, 0)) AS revenue_28d,
    count(order_id) AS orders_28d,
    count(DISTINCT customer_id) FILTER (recent) AS customers_7d,
    count(DISTINCT customer_id) AS customers_28d
FROM spans
GROUP BY span_end
