WITH patterns AS $int_order_patterns
SELECT * EXCLUDE (clv_score, clv_tier) FROM $scored_patterns
