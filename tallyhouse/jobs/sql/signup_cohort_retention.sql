WITH members AS (
    SELECT *, date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM $earliest_signups
),
months AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS month_offset,
        cohort_size, count(DISTINCT customer_id) AS active_customers,
        sum(ifnull(cents, 0)) AS revenue
    FROM members JOIN $orders_in_cents USING (customer_id)
    WHERE order_date >= signup_date
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset) AS cumulative_revenue
FROM months
