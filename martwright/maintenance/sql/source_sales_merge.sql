WITH winners AS (${maintenance/winning_changes})
SELECT * FROM winners WHERE Qty_Ordered <> 0
UNION ALL
SELECT *, NULL FROM (${plans/source_sales_load}) ANTI JOIN winners USING (Order_Id, Item_Id)
