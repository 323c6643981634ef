SELECT update_id, dataset_id, updated_at,
    lag(code_version) OVER (PARTITION BY dataset_id ORDER BY updated_at, update_id) AS old_version,
    code_version AS new_version,
    row_number() OVER (PARTITION BY dataset_id, code_version ORDER BY updated_at, update_id) > 1
        AS is_rollback
FROM dataset_updates
WHERE code_version IS NOT NULL
QUALIFY old_version <> new_version
