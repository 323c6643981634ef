SELECT step.step_id, step.dataset_id, step.started_at, count(*) AS open_builds
FROM dataset_runs step JOIN dataset_runs other USING (dataset_id)
WHERE (
    other.started_at < step.started_at
    OR other.started_at = step.started_at AND other.step_id < step.step_id
) AND (other.ended_at IS NULL OR other.ended_at > step.started_at)
GROUP BY ALL
