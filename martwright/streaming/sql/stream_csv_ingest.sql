SELECT ${plans/mart_columns}, file_name
FROM (${ingest/sales_csv_read}) r
WHERE r.qty_ordered <> 1
