WITH upstreams AS (
    SELECT dataset_id, upstream_id, lookback_minutes AS width
    FROM $stored_upstreams JOIN $refresh_policy USING (dataset_id)
    WHERE lookback_minutes IS NOT NULL
)
SELECT dataset_id, tick, upstream_count, ready_at FROM $readiness WHERE ready
