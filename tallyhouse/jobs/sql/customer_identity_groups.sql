WITH RECURSIVE owners AS (
    SELECT customer_id, translate(
        trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS mailbox
    FROM raw_customers
    WHERE customer_id IS NOT NULL
        AND mailbox LIKE '_%@_%' AND mailbox NOT LIKE '%@%@%' AND mailbox NOT LIKE '%.invalid'
),
kin (customer_id, relative) AS (
    SELECT customer_id, customer_id FROM $earliest_signups
    UNION
    SELECT kin.customer_id, other.customer_id
    FROM kin JOIN owners own ON own.customer_id = relative JOIN owners other USING (mailbox)
)
SELECT kin.customer_id, min(relative) AS group_id, count(DISTINCT relative) AS group_size,
    sum(ifnull(cents, 0)) AS group_revenue
FROM kin LEFT JOIN $orders_in_cents sale ON sale.customer_id = relative
GROUP BY ALL
