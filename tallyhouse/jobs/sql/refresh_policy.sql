SELECT dataset_id,
    if(resource_type = 'model', ifnull(materialized, 'view'), NULL) AS materialization,
    CASE
        WHEN materialization IS NULL THEN NULL
        WHEN materialization = 'view' THEN 'view'
        WHEN fqn[-1] = 'customer_lifetime_value' THEN 'clv'
        WHEN list_contains(tags, 'refresh_2min') THEN 'two_minute'
        WHEN list_contains(fqn, 'marts') THEN 'mart'
        ELSE 'other'
    END AS policy,
    MAP {'clv': 1, 'two_minute': 2, 'mart': 1, 'other': 1}[policy] AS tick_minutes,
    MAP {'clv': 5, 'two_minute': 2, 'mart': 10, 'other': 1}[policy] AS lookback_minutes
FROM dataset_catalog
