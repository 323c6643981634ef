SELECT dataset_id, count(*) OVER (PARTITION BY dataset_id) AS update_count,
    update_id AS last_update_id, updated_at AS last_updated_at, code_version, row_count
FROM dataset_updates
QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY updated_at DESC, update_id DESC) = 1
