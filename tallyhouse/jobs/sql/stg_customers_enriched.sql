SELECT *,
    date_diff('day', signup_date, DATE '2026-01-01') AS days_since_signup,
    regexp_extract(email, '@([^@]*)', 1) AS email_domain
FROM $stg_customers
