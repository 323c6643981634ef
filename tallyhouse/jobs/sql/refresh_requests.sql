WITH clock AS (SELECT TIMESTAMP '2025-12-31 06:09:30' AS instant),
audited AS $audited_updates,
upstreams AS $stored_upstreams,
timed AS (
    SELECT dataset_id, policy,
        time_bucket(to_minutes(tick_minutes), instant) AS tick,
        time_bucket(to_minutes(lookback_minutes), instant) AS lookback
    FROM $refresh_policy, clock
    WHERE policy <> 'view'
),
judged AS (
    SELECT dataset_id, policy,
        NOT EXISTS (FROM audited WHERE dataset_id = timed.dataset_id AND updated_at >= tick)
            AS tick_passed,
        (
            SELECT count(*) FROM upstreams
            WHERE dataset_id = timed.dataset_id AND NOT EXISTS (
                FROM audited WHERE dataset_id = upstream_id AND updated_at >= lookback
            )
        ) AS waiting_upstreams
    FROM timed
)
SELECT *, tick_passed AND waiting_upstreams = 0 AS requested FROM judged
UNION ALL
SELECT dataset_id, 'view', NULL, NULL, dataset_id IN (SELECT dataset_id FROM $views_due)
FROM $view_ids
