WITH priced AS (
    SELECT Order_Id, Order_Date, Item_Id, Price FROM (${plans/source_sales_load})
    WHERE Item_Id IS NOT NULL AND Price IS NOT NULL
),
medians AS (
    SELECT Item_Id, list(Price ORDER BY Price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY Item_Id
)
SELECT *, CASE WHEN Price > median_price THEN 'high' ELSE 'low' END AS direction
FROM priced JOIN medians USING (Item_Id)
WHERE median_price > 0
    AND (Price > 10 * median_price::DECIMAL(28, 2) OR 10 * Price::DECIMAL(28, 2) < median_price)
