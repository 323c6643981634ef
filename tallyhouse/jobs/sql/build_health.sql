WITH steps AS (
    SELECT *,
        max(ended_at) FILTER (status = 'SUCCESS') OVER (PARTITION BY dataset_id) AS last_success_at,
        CASE WHEN status = 'SUCCESS' AND ended_at >= started_at
            THEN date_sub('second', started_at, ended_at) END AS took
    FROM dataset_runs
)
SELECT dataset_id,
    count(ended_at) FILTER (status = 'SUCCESS') AS successes,
    count(ended_at) FILTER (status = 'FAILURE') AS failures,
    last_success_at, avg(took) AS mean_seconds, max(took) AS longest_seconds,
    count(*) - count(ended_at) AS open_steps,
    min(started_at) FILTER (ended_at IS NULL) AS open_since,
    count(*) FILTER (status = 'FAILURE' AND ended_at > ifnull(last_success_at, '-infinity'))
        AS failures_since_success
FROM steps
GROUP BY dataset_id, last_success_at
