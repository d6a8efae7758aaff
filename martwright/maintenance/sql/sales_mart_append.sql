WITH lines AS (${plans/staging_sales_build}),
orders AS (
    SELECT row(Order_Id, Ref_Num, Order_Date, Status, Year, Month) AS member,
        min(purchase_id) AS id, id AS stored_id
    FROM stored_orders GROUP BY member
    UNION ALL
    SELECT row(Order_Id, Ref_Num, Order_Date, Status, Year, Month), row_number() OVER (
        ORDER BY Order_Date NULLS FIRST, Order_Id NULLS FIRST, Ref_Num NULLS FIRST,
            Status NULLS FIRST, Year NULLS FIRST, Month NULLS FIRST
    ) + greatest(
        (SELECT coalesce(max(purchase_id), 0) FROM stored_orders),
        (SELECT coalesce(max(purchase_id), 0) FROM stored_fact)
    ), NULL
    FROM (
        SELECT Order_Id, Ref_Num, Order_Date, Status, Year, Month FROM lines
        EXCEPT SELECT order_id, ref_num, order_date, status, year, month FROM stored_orders
    )
),
items AS (
    SELECT row(Item_Id, Item_Name, Category) AS member,
        min(product_id) AS id, id AS stored_id
    FROM stored_items GROUP BY member
    UNION ALL
    SELECT row(Item_Id, Item_Name, Category), row_number() OVER (
        ORDER BY Item_Id NULLS FIRST, Item_Name NULLS FIRST, Category NULLS FIRST
    ) + greatest(
        (SELECT coalesce(max(product_id), 0) FROM stored_items),
        (SELECT coalesce(max(product_id), 0) FROM stored_fact)
    ), NULL
    FROM (
        SELECT Item_Id, Item_Name, Category FROM lines
        EXCEPT SELECT item_id, item_name, category FROM stored_items
    )
),
customers AS (
    SELECT row(Cust_Id, User_Name, Gender) AS member,
        min(user_id) AS id, id AS stored_id
    FROM stored_customers GROUP BY member
    UNION ALL
    SELECT row(Cust_Id, User_Name, Gender), row_number() OVER (
        ORDER BY Cust_Id NULLS FIRST, User_Name NULLS FIRST, Gender NULLS FIRST
    ) + greatest(
        (SELECT coalesce(max(user_id), 0) FROM stored_customers),
        (SELECT coalesce(max(user_id), 0) FROM stored_fact)
    ), NULL
    FROM (
        SELECT Cust_Id, User_Name, Gender FROM lines
        EXCEPT SELECT cust_id, user_name, gender FROM stored_customers
    )
),
address AS (
    SELECT row(State, County, City, Place_Name, Zip) AS member,
        min(add_id) AS id, id AS stored_id
    FROM stored_address GROUP BY member
    UNION ALL
    SELECT row(State, County, City, Place_Name, Zip), row_number() OVER (
        ORDER BY State NULLS FIRST, County NULLS FIRST, City NULLS FIRST,
            Place_Name NULLS FIRST, Zip NULLS FIRST
    ) + greatest(
        (SELECT coalesce(max(add_id), 0) FROM stored_address),
        (SELECT coalesce(max(add_id), 0) FROM stored_fact)
    ), NULL
    FROM (
        SELECT State, County, City, Place_Name, Zip FROM lines
        EXCEPT SELECT state, county, city, place_name, zip FROM stored_address
    )
),
region AS (
    SELECT row(Region) AS member,
        min(region_id) AS id, id AS stored_id
    FROM stored_region GROUP BY member
    UNION ALL
    SELECT row(Region), row_number() OVER (
        ORDER BY Region NULLS FIRST
    ) + greatest(
        (SELECT coalesce(max(region_id), 0) FROM stored_region),
        (SELECT coalesce(max(region_id), 0) FROM stored_fact)
    ), NULL
    FROM (
        SELECT Region FROM lines
        EXCEPT SELECT region FROM stored_region
    )
)
SELECT Sales_ID + (SELECT greatest(max(sales_id), 0) FROM stored_fact) AS Sales_ID,
    orders.id AS Purchase_Id, items.id AS Product_Id, customers.id AS User_Id,
    address.id AS Add_Id, region.id AS Region_Id,
    Age, Discount_Amount, Price, Qty_Ordered, Total, Value, Discount_Percent,
    Order_Id, Item_Id, Cust_Id, Zip, items.stored_id AS stored_product_id,
    customers.stored_id AS stored_user_id, address.stored_id AS stored_add_id
FROM lines
JOIN orders ON orders.member = row(Order_Id, Ref_Num, Order_Date, Status, Year, Month)
JOIN items ON items.member = row(Item_Id, Item_Name, Category)
JOIN customers ON customers.member = row(Cust_Id, User_Name, Gender)
JOIN address ON address.member = row(State, County, City, Place_Name, Zip)
JOIN region ON region.member = row(lines.Region)
WHERE ${plans/has_all_keys}
