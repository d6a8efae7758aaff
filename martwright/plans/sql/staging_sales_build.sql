SELECT *, row_number() OVER (
    ORDER BY Order_Date NULLS FIRST, Order_Id NULLS FIRST, Item_Id NULLS FIRST,
        md5(array_to_string([coalesce(field, '\N') FOR field IN [
            Ref_Num::TEXT, Status, Year::TEXT, Month::TEXT, Item_Name, Category, Cust_Id::TEXT,
            User_Name, Gender, State, County, City, Place_Name, Zip, Region, Age::TEXT,
            Discount_Amount::TEXT, Price::TEXT, Qty_Ordered::TEXT, Total::TEXT, Value::TEXT,
            Discount_Percent::TEXT
        ]], '|'))
) AS Sales_ID
FROM (${plans/source_sales_load})
