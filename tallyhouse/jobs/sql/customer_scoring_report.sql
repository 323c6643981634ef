SELECT clv_tier, count(*) AS customer_count,
    round(sum(frequency_score)::DOUBLE / count(*) * 100) / 100 AS avg_frequency_score,
    round(sum(monetary_score)::DOUBLE / count(*) * 100) / 100 AS avg_monetary_score,
    round(sum(reliability_score)::DOUBLE / count(*) * 100) / 100 AS avg_reliability_score,
    round(sum(total_spent)::DOUBLE / count(total_spent) * 100) / 100 AS avg_total_spent,
    sum(total_spent) AS total_revenue
FROM $customer_lifetime_value
GROUP BY ALL
