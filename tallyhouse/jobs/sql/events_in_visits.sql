WITH gaps AS (
    SELECT *, lag(happened) OVER (PARTITION BY customer_id ORDER BY happened) AS previous
    FROM $timed_customer_events
)
SELECT *,
    count(*) FILTER (previous IS NULL OR happened > previous + INTERVAL 30 MINUTE)
        OVER (PARTITION BY customer_id ORDER BY happened) AS visit_number
FROM gaps
