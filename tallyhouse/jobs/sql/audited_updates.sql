SELECT * FROM dataset_updates WHERE updated_at <= TIMESTAMP '2025-12-31 06:09:30'
