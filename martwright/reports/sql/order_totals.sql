SELECT Order_Id, min(Order_Date) AS Order_Date, min(Cust_Id) AS Cust_Id, count(*) AS line_count,
    count(DISTINCT Item_Id) AS item_count, count(DISTINCT Status) AS status_count,
    ${reports/sales_sums}
FROM (${plans/source_sales_load})
WHERE Order_Id IS NOT NULL
GROUP BY Order_Id
