SELECT line_id, try_cast(fields[1] AS BIGINT) AS customer_id,
    fields[2] AS first_name, fields[3] AS last_name, fields[4] AS email,
    try_cast(fields[5] AS DATE) AS created_at
FROM $csv_records
WHERE target = 'raw_customers'
    AND (fields[1] IS NULL OR regexp_full_match(fields[1], '-?\d+') AND customer_id IS NOT NULL)
    AND (fields[5] IS NULL OR length(fields[5]) = 10 AND created_at::VARCHAR = fields[5])
