SELECT date_trunc('month', Order_Date)::DATE AS order_month, Category,
    count(*) FILTER (NOT merged) AS lines_before,
    coalesce(sum(Total) FILTER (NOT merged), 0)::DECIMAL(28, 2) AS total_before,
    count(*) FILTER (merged) AS lines_after,
    coalesce(sum(Total) FILTER (merged), 0)::DECIMAL(28, 2) AS total_after
FROM (
    SELECT false AS merged, Order_Date, Category, Total FROM (${plans/source_sales_load})
    UNION ALL SELECT true, Order_Date, Category, Total FROM (${maintenance/source_sales_merge})
)
GROUP BY ALL
