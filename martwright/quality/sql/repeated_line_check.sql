SELECT Order_Id, Item_Id, Status, Total, copies,
    (Total * (copies - 1))::DECIMAL(28, 2) AS excess_total
FROM (SELECT *, count(*) AS copies FROM (${plans/source_sales_load}) GROUP BY ALL)
WHERE copies > 1
