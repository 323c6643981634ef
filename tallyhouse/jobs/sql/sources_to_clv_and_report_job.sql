SELECT *, customer_count AS mart_rows, total_revenue AS mart_revenue FROM $customers_to_report_job
