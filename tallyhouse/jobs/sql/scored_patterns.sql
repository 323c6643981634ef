-- Each score is 1 plus the number of floors reached by a row of the relation "patterns".
SELECT *,
    (1 + len([bar FOR bar IN [1, 2, 3, 5] IF order_count >= bar]))::INT AS frequency_score,
    (1 + len([bar FOR bar IN [50, 150, 300, 500] IF total_spent >= bar]))::INT AS monetary_score,
    if(order_count = 0, 0, round(completed_orders / order_count * 100) / 100) AS completion_rate,
    (1 + len([
        tenths FOR tenths IN [3, 5, 7, 9]
        IF order_count > 0 AND completed_orders * 10 >= order_count * tenths
    ]))::INT AS reliability_score,
    ((35 * frequency_score + 45 * monetary_score + 20 * reliability_score) * 0.01)::DECIMAL(18, 2)
        AS clv_score,
    ['bronze', 'silver', 'gold', 'platinum'][least(floor(clv_score), 4)::INT] AS clv_tier
FROM patterns
