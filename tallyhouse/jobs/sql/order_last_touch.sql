SELECT order_id, sale.customer_id, order_date, order_amount, happened AS viewed_at, page_url
FROM (SELECT *, row_number() OVER () AS line FROM $stg_orders) sale
LEFT JOIN (
    SELECT * FROM $timed_customer_events WHERE event_type = 'page_view' AND page_url IS NOT NULL
) seen ON seen.customer_id = sale.customer_id
    AND happened::DATE BETWEEN order_date - 7 AND order_date
QUALIFY row_number() OVER (PARTITION BY line ORDER BY happened DESC, page_url DESC) = 1
