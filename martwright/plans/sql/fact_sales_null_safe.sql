SELECT Sales_ID, Purchase_Id, Product_Id, User_Id, Add_Id, Region_Id,
    Age, Discount_Amount, Price, Qty_Ordered, Total, Value, Discount_Percent,
    o.Order_Id, i.Item_Id, c.Cust_Id, a.Zip
FROM (${plans/staging_sales_build}) s
JOIN (${plans/dim_orders_build}) o
    ON s.Order_Id IS NOT DISTINCT FROM o.Order_Id
    AND s.Ref_Num IS NOT DISTINCT FROM o.Ref_Num
    AND s.Order_Date IS NOT DISTINCT FROM o.Order_Date
    AND s.Status IS NOT DISTINCT FROM o.Status
    AND s.Year IS NOT DISTINCT FROM o.Year
    AND s.Month IS NOT DISTINCT FROM o.Month
JOIN (${plans/dim_items_build}) i
    ON s.Item_Id IS NOT DISTINCT FROM i.Item_Id
    AND s.Item_Name IS NOT DISTINCT FROM i.Item_Name
    AND s.Category IS NOT DISTINCT FROM i.Category
JOIN (${plans/dim_customers_build}) c
    ON s.Cust_Id IS NOT DISTINCT FROM c.Cust_Id
    AND s.User_Name IS NOT DISTINCT FROM c.User_Name
    AND s.Gender IS NOT DISTINCT FROM c.Gender
JOIN (${plans/dim_address_build}) a
    ON s.State IS NOT DISTINCT FROM a.State
    AND s.County IS NOT DISTINCT FROM a.County
    AND s.City IS NOT DISTINCT FROM a.City
    AND s.Place_Name IS NOT DISTINCT FROM a.Place_Name
    AND s.Zip IS NOT DISTINCT FROM a.Zip
JOIN (${plans/dim_region_build}) r
    ON s.Region IS NOT DISTINCT FROM r.Region
