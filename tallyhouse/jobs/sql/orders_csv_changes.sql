WITH held AS (SELECT order_id, list_sort(list(o)) AS entries FROM raw_orders o GROUP BY ALL),
sent AS (SELECT order_id, list_sort(list(o)) AS entries FROM $load_orders_csv o GROUP BY ALL)
SELECT order_id,
    if(held.entries IS NULL, 'added', if(sent.entries IS NULL, 'removed', 'changed'))
        AS change_type,
    ifnull(len(held.entries), 0) AS stored_rows,
    ifnull(len(sent.entries), 0) AS export_rows
FROM held FULL JOIN sent USING (order_id)
WHERE order_id IS NOT NULL AND held.entries IS DISTINCT FROM sent.entries
