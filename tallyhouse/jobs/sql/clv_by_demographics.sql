WITH placed AS (
    SELECT mart.*, ifnull(country, 'unknown') AS country, ifnull(age_group, 'unknown') AS age_group
    FROM $customer_lifetime_value mart LEFT JOIN $agreed_demographics USING (customer_id)
)
SELECT ['country_age', 'country', 'age', 'all'][1 + grouping(country, age_group)] AS level,
    country, age_group, count(*) AS customer_count,
    count(*) FILTER (clv_tier = 'platinum') AS platinum_count,
    sum(total_spent) AS total_revenue, sum(clv_score)::DOUBLE / count(*) AS avg_clv_score
FROM placed
GROUP BY CUBE (country, age_group)
HAVING count(*) > 0
