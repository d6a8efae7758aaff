SELECT Sales_ID, Purchase_Id, Product_Id, User_Id, Add_Id, Region_Id,
    Age, Discount_Amount, Price, Qty_Ordered, Total, Value, Discount_Percent,
    o.Order_Id, i.Item_Id, c.Cust_Id, a.Zip
FROM (${plans/staging_sales_build}) s
JOIN (${plans/dim_orders_build}) o USING (Order_Id, Ref_Num, Order_Date, Status, Year, Month)
JOIN (${plans/dim_items_build}) i USING (Item_Id, Item_Name, Category)
JOIN (${plans/dim_customers_build}) c USING (Cust_Id, User_Name, Gender)
JOIN (${plans/dim_address_build}) a USING (State, County, City, Place_Name, Zip)
JOIN (${plans/dim_region_build}) r USING (Region)
