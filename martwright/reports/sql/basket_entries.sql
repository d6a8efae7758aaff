-- The distinct items of each order.
SELECT DISTINCT Order_Id AS basket, Item_Id AS item
FROM (${plans/source_sales_load})
WHERE Order_Id IS NOT NULL AND Item_Id IS NOT NULL
