WITH patterns AS $int_order_patterns
SELECT * EXCLUDE (completed_orders, completion_rate, clv_score, clv_tier),
    completion_rate, clv_score, clv_tier
FROM $scored_patterns
