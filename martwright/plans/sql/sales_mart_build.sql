SELECT *
FROM (SELECT ${plans/mart_columns} FROM (${ingest/sales_csv_read}) r WHERE r.qty_ordered <> 1)
WHERE ${plans/has_all_keys}
