-- The fewest edges from each upstream to each dataset, passing only the ids in "passable".
WITH RECURSIVE paths (dataset_id, upstream_id, hops) USING KEY (dataset_id, upstream_id) AS (
    SELECT *, 1 FROM $direct_upstreams
    UNION ALL
    SELECT DISTINCT paths.dataset_id, src_id, paths.hops + 1
    FROM paths JOIN dataset_edges ON dst_id = paths.upstream_id
    WHERE src_id <> paths.dataset_id AND dst_id IN (FROM passable) AND NOT EXISTS (
        FROM recurring.paths known
        WHERE known.dataset_id = paths.dataset_id AND known.upstream_id = src_id
    )
)
SELECT * FROM paths
