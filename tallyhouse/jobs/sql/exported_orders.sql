SELECT line_id,
    try_cast(fields[1] AS BIGINT) AS order_id, try_cast(fields[2] AS BIGINT) AS customer_id,
    try_cast(fields[3] AS DATE) AS order_date, try_cast(fields[4] AS DOUBLE) AS amount,
    fields[5] AS status
FROM $csv_records
WHERE target = 'raw_orders'
    AND (fields[1] IS NULL OR regexp_full_match(fields[1], '-?\d+') AND order_id IS NOT NULL)
    AND (fields[2] IS NULL OR regexp_full_match(fields[2], '-?\d+') AND customer_id IS NOT NULL)
    AND (fields[3] IS NULL OR length(fields[3]) = 10 AND order_date::VARCHAR = fields[3])
    AND (fields[4] IS NULL OR regexp_full_match(fields[4], '-?\d+(\.\d+)?'))
