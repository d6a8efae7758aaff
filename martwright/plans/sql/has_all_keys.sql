-- Condition: a line has no null in its dimension columns.
(
    Order_Id IS NOT NULL AND Ref_Num IS NOT NULL AND Order_Date IS NOT NULL
    AND Status IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL
    AND Item_Id IS NOT NULL AND Item_Name IS NOT NULL AND Category IS NOT NULL
    AND Cust_Id IS NOT NULL AND User_Name IS NOT NULL AND Gender IS NOT NULL
    AND State IS NOT NULL AND County IS NOT NULL AND City IS NOT NULL
    AND Place_Name IS NOT NULL AND Zip IS NOT NULL AND Region IS NOT NULL
)
