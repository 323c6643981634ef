SELECT * REPLACE (try_cast(household_income AS DECIMAL(10, 2)) AS household_income)
FROM customer_demographics
