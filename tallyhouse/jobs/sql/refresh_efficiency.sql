WITH upstreams AS $stored_upstreams,
builds AS (
    SELECT dataset_id, updated_at, code_version FROM dataset_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY dataset_id, updated_at)
),
rebuilds AS (
    SELECT dataset_id, updated_at AS built_at, lag(updated_at) OVER in_time AS since,
        coalesce(code_version <> lag(code_version) OVER in_time, false) AS new_code
    FROM builds
    WINDOW in_time AS (PARTITION BY dataset_id ORDER BY updated_at)
    QUALIFY since IS NOT NULL
),
lags AS (
    SELECT rebuilds.dataset_id, new_code,
        epoch_us(built_at) - epoch_us(min(updated_at)) AS microseconds
    FROM rebuilds JOIN upstreams ON upstreams.dataset_id = rebuilds.dataset_id
    LEFT JOIN dataset_updates news
        ON news.dataset_id = upstream_id AND updated_at > since AND updated_at <= built_at
    GROUP BY rebuilds.dataset_id, built_at, new_code
)
SELECT dataset_id, count(*) AS rebuilds,
    count(*) FILTER (microseconds IS NULL AND NOT new_code) AS needless_rebuilds,
    coalesce(sum(microseconds), 0) / 1e6 AS total_lag_seconds,
    max(microseconds) / 1e6 AS max_lag_seconds
FROM lags
GROUP BY ALL
