SELECT *, concat_ws(',',
    CASE WHEN Order_Id IS NULL THEN 'Order_Id' END,
    CASE WHEN Ref_Num IS NULL THEN 'Ref_Num' END,
    CASE WHEN Order_Date IS NULL THEN 'Order_Date' END,
    CASE WHEN Status IS NULL THEN 'Status' END,
    CASE WHEN Year IS NULL THEN 'Year' END,
    CASE WHEN Month IS NULL THEN 'Month' END,
    CASE WHEN Item_Id IS NULL THEN 'Item_Id' END,
    CASE WHEN Item_Name IS NULL THEN 'Item_Name' END,
    CASE WHEN Category IS NULL THEN 'Category' END,
    CASE WHEN Cust_Id IS NULL THEN 'Cust_Id' END,
    CASE WHEN User_Name IS NULL THEN 'User_Name' END,
    CASE WHEN Gender IS NULL THEN 'Gender' END,
    CASE WHEN State IS NULL THEN 'State' END,
    CASE WHEN County IS NULL THEN 'County' END,
    CASE WHEN City IS NULL THEN 'City' END,
    CASE WHEN Place_Name IS NULL THEN 'Place_Name' END,
    CASE WHEN Zip IS NULL THEN 'Zip' END,
    CASE WHEN Region IS NULL THEN 'Region' END
) AS null_columns
FROM (${plans/source_sales_load})
WHERE NOT ${plans/has_all_keys}
