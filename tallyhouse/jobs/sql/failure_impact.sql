WITH failing AS (
    SELECT dataset_id FROM dataset_runs
    WHERE ended_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY ended_at DESC, step_id DESC) = 1
        AND status = 'FAILURE'
)
SELECT dataset_id, count(*) AS failing_upstreams,
    first(upstream_id ORDER BY hops, upstream_id) AS nearest_failing_id, min(hops) AS hops
FROM $upstream_lineage
WHERE upstream_id IN (FROM failing)
GROUP BY dataset_id
