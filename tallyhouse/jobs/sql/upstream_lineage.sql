WITH passable AS (SELECT dst_id FROM dataset_edges) SELECT * FROM $shortest_upstream_paths
