WITH winners AS (${maintenance/winning_changes}),
loaded AS (FROM (${plans/sales_mart_build}) UNION ALL FROM (${plans/source_sales_load}))
SELECT *
FROM (
    SELECT * EXCLUDE (change_id) FROM winners WHERE Qty_Ordered <> 0
    UNION ALL SELECT * FROM loaded ANTI JOIN winners USING (Order_Id, Item_Id)
)
WHERE ${plans/has_all_keys}
