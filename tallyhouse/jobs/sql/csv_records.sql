-- The lines with exactly five well-quoted fields, as a list of texts in which empty is null.
SELECT line_id, target, [
    nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
] AS fields
FROM csv_lines
WHERE line_no <> 1 AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){5}')
