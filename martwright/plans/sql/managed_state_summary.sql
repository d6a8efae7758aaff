SELECT Year, State, count(*) AS line_count, sum(Qty_Ordered)::BIGINT AS units,
    sum(Discount_Amount)::DECIMAL(28, 2) AS discount, sum(Total)::DECIMAL(28, 2) AS revenue
FROM (${plans/source_sales_load})
GROUP BY Year, State
