WITH needs AS (
    SELECT *, upstream_id IN (
        SELECT dataset_id FROM $audited_updates WHERE updated_at >= TIMESTAMP '2025-12-31 06:00:00'
    ) AS updated
    FROM $direct_upstreams
    WHERE upstream_id NOT IN $view_ids
),
tallies AS (
    SELECT dataset_id, count(upstream_id) AS upstream_count,
        count(*) FILTER (updated) AS updated_count,
        dataset_id IN (SELECT dataset_id FROM dataset_runs WHERE ended_at IS NULL) AS in_progress
    FROM $refresh_policy LEFT JOIN needs USING (dataset_id)
    WHERE policy <> 'view'
    GROUP BY dataset_id
)
SELECT *, updated_count = upstream_count AND NOT in_progress AS ready FROM tallies
