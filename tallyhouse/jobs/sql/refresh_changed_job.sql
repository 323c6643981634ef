SELECT product,
    product NOT IN ('stg_orders_enriched', 'order_summary', 'enriched_web_sessions') AS rebuilt,
    earlier.row_count AS rows_before,
    later.row_count AS rows_after
FROM $derived_table_sizes earlier
JOIN (WITH raw_customers AS $load_customers_csv SELECT * FROM $derived_table_sizes) later
    USING (product)
