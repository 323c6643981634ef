WITH RECURSIVE ids AS (SELECT dataset_id FROM dataset_catalog),
links AS (SELECT * FROM dataset_edges WHERE src_id IN (FROM ids) AND dst_id IN (FROM ids)),
stuck AS (
    WITH dataset_edges AS (FROM links), circling AS (SELECT dataset_id FROM $lineage_cycles)
    SELECT dataset_id FROM (
        SELECT * FROM circling
        UNION SELECT dataset_id FROM $upstream_lineage WHERE upstream_id IN (FROM circling)
    )
),
walks (dataset_id, steps) AS (
    SELECT dataset_id, 0 FROM ids WHERE dataset_id NOT IN (FROM stuck)
    UNION
    SELECT dst_id, steps + 1 FROM walks JOIN links ON src_id = dataset_id
    WHERE dst_id NOT IN (FROM stuck)
)
SELECT dataset_id, max(steps) AS level, max(steps) IS NULL AS blocked
FROM ids LEFT JOIN walks USING (dataset_id)
GROUP BY dataset_id
