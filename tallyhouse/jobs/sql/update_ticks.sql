SELECT cron_schedule,
    time_bucket(to_minutes(width), updated_at, TIMESTAMP '2000-01-01 06:00:00') AS tick,
    count(*) AS update_count, count(DISTINCT dataset_id) AS dataset_count
FROM dataset_updates, (
    VALUES ('* * * * *', 1), ('*/2 * * * *', 2), ('*/5 * * * *', 5), ('*/10 * * * *', 10),
        ('0 * * * *', 60), ('0 6 * * *', 1440)
) AS cadences (cron_schedule, width)
GROUP BY ALL
