WITH passable AS $view_ids
SELECT * FROM $shortest_upstream_paths SEMI JOIN dataset_catalog USING (dataset_id)
WHERE dataset_id NOT IN (FROM passable) AND upstream_id NOT IN (FROM passable)
