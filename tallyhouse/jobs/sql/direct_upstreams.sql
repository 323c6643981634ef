SELECT DISTINCT dst_id AS dataset_id, src_id AS upstream_id
FROM dataset_edges
WHERE src_id <> dst_id
