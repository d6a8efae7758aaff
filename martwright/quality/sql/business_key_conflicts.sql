WITH lines AS (${plans/source_sales_load}),
members (dimension, business_id, n) AS (
    SELECT 'orders', Order_Id::VARCHAR, count(*) FROM lines
    GROUP BY Order_Id, Ref_Num, Order_Date, Status, Year, Month
    UNION ALL
    SELECT 'items', Item_Id::VARCHAR, count(*) FROM lines GROUP BY Item_Id, Item_Name, Category
    UNION ALL
    SELECT 'customers', Cust_Id::VARCHAR, count(*) FROM lines GROUP BY Cust_Id, User_Name, Gender
    UNION ALL
    SELECT 'address', Zip, count(*) FROM lines GROUP BY Zip, State, County, City, Place_Name
)
SELECT dimension, business_id, count(*) AS member_count, sum(n)::BIGINT AS line_count,
    max(n) AS top_member_lines
FROM members
WHERE business_id IS NOT NULL
GROUP BY dimension, business_id
HAVING count(*) > 1
