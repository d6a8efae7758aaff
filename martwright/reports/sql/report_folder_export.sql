SELECT Year, Month, count(*) AS line_count, sum(Qty_Ordered)::BIGINT AS units,
    coalesce(sum(Total), 0)::DECIMAL(28, 2) AS revenue, count(*) - count(Total) AS null_totals,
    sum(length(Item_Name) + length(User_Name) + length(Place_Name))::BIGINT AS text_length
FROM (${plans/source_sales_load})
WHERE ${plans/has_all_keys}
GROUP BY Year, Month
