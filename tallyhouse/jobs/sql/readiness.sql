-- For the rows of dataset_id, upstream_id and period width in the relation "upstreams".
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY dataset_id) AS upstream_count FROM upstreams
),
arrivals AS (
    SELECT counted.dataset_id, upstream_count, upstream_id,
        time_bucket(to_minutes(width), updated_at) AS tick, min(updated_at) AS arrived
    FROM counted JOIN dataset_updates ON dataset_updates.dataset_id = upstream_id
    GROUP BY ALL
)
SELECT dataset_id, tick, upstream_count, count(*) AS updated_count,
    updated_count = upstream_count AS ready, if(ready, max(arrived), NULL) AS ready_at
FROM arrivals
GROUP BY dataset_id, tick, upstream_count
