WITH lines AS (${plans/source_sales_load}),
facts AS (SELECT * FROM lines WHERE ${plans/has_all_keys}),
totals (table_name, written_in_run, row_count, sum_total) AS (
    SELECT 'source_sales', 1, count(*), coalesce(sum(Total), 0) FROM lines
    UNION ALL SELECT 'staging_sales', 1, count(*), coalesce(sum(Total), 0) FROM lines
    UNION ALL SELECT 'dim_orders', 1, count(*), NULL FROM (${plans/dim_orders_build})
    UNION ALL SELECT 'dim_items', 2, count(*), NULL FROM (${plans/dim_items_build})
    UNION ALL SELECT 'dim_customers', 2, count(*), NULL FROM (${plans/dim_customers_build})
    UNION ALL SELECT 'dim_address', 2, count(*), NULL FROM (${plans/dim_address_build})
    UNION ALL SELECT 'dim_region', 2, count(*), NULL FROM (${plans/dim_region_build})
    UNION ALL SELECT 'fact_sales', 2, count(*), coalesce(sum(Total), 0) FROM facts
    UNION ALL SELECT 'report_sales', 2, count(*), coalesce(sum(Total), 0) FROM facts
)
SELECT * REPLACE (sum_total::DECIMAL(28, 2) AS sum_total) FROM totals
