WITH sales_export AS (${ingest/sales_csv_read}),
faults (check_name, group_value, figure) AS (
    SELECT 'duplicate_members',
        unnest(['dim_orders', 'dim_items', 'dim_customers', 'dim_address', 'dim_region']), 0
    UNION ALL SELECT 'order_date_mismatches', NULL, 0
    UNION ALL SELECT 'top_sales_differences', NULL, count(DISTINCT position)
    FROM (${quality/top_sales_check}) WHERE NOT sides_agree
)
SELECT * FROM (${quality/source_target_reconciliation})
UNION ALL
SELECT check_name, group_value, 0, figure, -figure, figure = 0 FROM faults
