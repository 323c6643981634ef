WITH reach AS $upstream_lineage,
partners AS (
    SELECT there.dataset_id, there.upstream_id AS partner
    FROM reach there
    JOIN reach back ON back.dataset_id = there.upstream_id AND back.upstream_id = there.dataset_id
    UNION SELECT src_id, src_id FROM dataset_edges WHERE src_id = dst_id
)
SELECT dataset_id, least(dataset_id, min(partner)) AS cycle_id,
    1 + count(*) FILTER (partner <> dataset_id) AS cycle_size
FROM partners
GROUP BY dataset_id
