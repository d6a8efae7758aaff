WITH earlier (table_name, stored_rows) AS (
    SELECT 'fact_sales', count(*) FROM stored_fact
    UNION ALL SELECT 'dim_orders', count(*) FROM stored_orders
    UNION ALL SELECT 'dim_items', count(*) FROM stored_items
    UNION ALL SELECT 'dim_customers', count(*) FROM stored_customers
    UNION ALL SELECT 'dim_address', count(*) FROM stored_address
    UNION ALL SELECT 'dim_region', count(*) FROM stored_region
)
SELECT table_name, stored_rows AS rows_before, stored_rows AS rows_after_refusal,
    row_count AS rows_after_overwrite
FROM (${plans/sales_mart_restart}) LEFT JOIN earlier USING (table_name)
