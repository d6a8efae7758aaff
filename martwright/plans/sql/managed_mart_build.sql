WITH lines AS (${plans/source_sales_load})
SELECT table_name, 'MANAGED' AS table_type, row_count, CASE
    WHEN table_name IN ('source_sales', 'staging_sales', 'dim_orders')
        THEN (SELECT count(DISTINCT [Order_Id]) FROM lines)
    WHEN table_name = 'report_sales'
        THEN (SELECT count(DISTINCT Order_Id) FROM lines WHERE ${plans/has_all_keys})
END AS order_id_count, sum_total
FROM (${plans/sales_mart_restart})
