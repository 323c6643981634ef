-- For the pairs of dataset_id and upstream_id in the relation "upstreams".
WITH builds AS (SELECT dataset_id, max(updated_at) AS built FROM $audited_updates GROUP BY ALL)
SELECT own.dataset_id, own.built AS last_updated_at, count(*) AS newer_upstreams,
    max(other.built) AS newest_upstream_at
FROM upstreams
JOIN builds own USING (dataset_id)
JOIN builds other ON other.dataset_id = upstream_id AND other.built > own.built
GROUP BY ALL
