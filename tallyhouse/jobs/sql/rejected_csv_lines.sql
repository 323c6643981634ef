WITH fields AS (
    SELECT line_id, target, unnest(fields) AS text, generate_subscripts(fields, 1) AS place,
        if(
            target = 'raw_orders',
            ['order_id', 'customer_id', 'order_date', 'amount', 'status'],
            ['customer_id', 'first_name', 'last_name', 'email', 'created_at']
        ) AS names
    FROM $csv_records
),
unreadable AS (
    SELECT line_id, arg_min(names[place], place) AS name
    FROM fields
    WHERE text IS NOT NULL AND CASE
        WHEN names[place] IN ('order_id', 'customer_id')
            THEN NOT regexp_full_match(text, '-?\d+') OR try_cast(text AS BIGINT) IS NULL
        WHEN names[place] IN ('order_date', 'created_at')
            THEN length(text) <> 10 OR try_cast(text AS DATE)::VARCHAR IS DISTINCT FROM text
        WHEN names[place] = 'amount' THEN NOT regexp_full_match(text, '-?\d+(\.\d+)?')
    END
    GROUP BY line_id
),
judged AS (
    SELECT target, file_name, line_no, line, CASE
        WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'broken quoting'
        WHEN line_id NOT IN (SELECT line_id FROM fields) THEN 'wrong number of fields'
        ELSE 'unreadable ' || name
    END AS problem
    FROM csv_lines LEFT JOIN unreadable USING (line_id)
    WHERE target IN ('raw_customers', 'raw_orders') AND line_no <> 1 AND line <> ''
)
SELECT * FROM judged WHERE problem IS NOT NULL
