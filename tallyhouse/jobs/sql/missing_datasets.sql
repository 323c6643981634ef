SELECT dataset_id, project_id, dataset_key, resource_type
FROM dataset_catalog ANTI JOIN $audited_updates USING (dataset_id)
