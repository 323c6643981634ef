SELECT customer_id,
    if(count(DISTINCT country) = 1, any_value(country), NULL) AS country,
    if(count(DISTINCT age_group) = 1, any_value(age_group), NULL) AS age_group
FROM customer_demographics
GROUP BY customer_id
