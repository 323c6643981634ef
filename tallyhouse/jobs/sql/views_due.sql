SELECT dataset_id, if(last_update_id IS NULL, 'missing', 'code_changed') AS reason,
    defined.code_version, built.code_version AS built_version
FROM dataset_catalog defined
LEFT JOIN (
    WITH audited AS $audited_updates
    SELECT * FROM (WITH dataset_updates AS (FROM audited) SELECT * FROM $latest_updates)
) built USING (dataset_id)
WHERE dataset_id IN $view_ids
    AND (last_update_id IS NULL OR defined.code_version <> built.code_version)
