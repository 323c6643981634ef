WITH crons AS (
    SELECT job_id, string_split(cron_schedule, ' ') AS fields,
        try_cast(regexp_extract(cron_schedule, '^\*/(\d+) ', 1) AS INT) AS step
    FROM job_schedules
    WHERE regexp_full_match(cron_schedule, '((\*|\*/\d\d?|\d\d?) \*|\d\d? \d\d?) \* \* \*')
),
ticks AS (
    SELECT job_id, tick, lead(tick) OVER (PARTITION BY job_id ORDER BY tick) AS next_tick
    FROM crons, range(TIMESTAMP '2025-12-30', TIMESTAMP '2026-01-02', INTERVAL 1 MINUTE) AS _ (tick)
    WHERE (
        fields[1] = '*' OR minute(tick) = try_cast(fields[1] AS INT)
        OR step <= 59 AND minute(tick) % nullif(step, 0) = 0
    ) AND (fields[2] = '*' OR hour(tick) = try_cast(fields[2] AS INT))
),
runs AS (
    SELECT job_id, min(started_at) AS began, max(ifnull(ended_at, 'infinity')) AS finished
    FROM dataset_runs
    GROUP BY job_id, run_id
)
SELECT job_id, tick,
    count(*) FILTER (began >= tick AND began < next_tick) AS runs_started,
    count(*) FILTER (began < tick AND finished > tick) > 0 AS still_running
FROM ticks LEFT JOIN runs USING (job_id)
WHERE tick <= TIMESTAMP '2025-12-31 06:09:30'
GROUP BY ALL
