SELECT dataset_id FROM $refresh_policy WHERE policy = 'view'
