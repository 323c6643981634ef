WITH after_view AS (
    SELECT *, min(happened) FILTER (event_type = 'page_view')
        OVER (PARTITION BY customer_id, visit_number) AS viewed_at
    FROM $events_in_visits
),
after_cart AS (
    SELECT *, min(happened) FILTER (event_type = 'add_to_cart' AND happened >= viewed_at)
        OVER (PARTITION BY customer_id, visit_number) AS carted_at
    FROM after_view
),
steps AS (
    SELECT min(happened)::DATE AS visit_date, min(viewed_at) AS viewed_at,
        min(carted_at) AS carted_at,
        min(happened) FILTER (event_type = 'purchase' AND happened >= carted_at) AS purchased_at
    FROM after_cart
    GROUP BY customer_id, visit_number
)
SELECT visit_date, count(*) AS visits, count(viewed_at) AS viewed, count(carted_at) AS carted,
    count(purchased_at) AS purchased, purchased / nullif(viewed, 0) AS conversion_rate
FROM steps
GROUP BY visit_date
