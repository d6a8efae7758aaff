SELECT ${plans/mart_columns}
FROM sales_export
WHERE sales_export.qty_ordered <> 1
