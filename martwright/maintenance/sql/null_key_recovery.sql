WITH voted AS (
    SELECT *,
        2 * count(Ref_Num) OVER (PARTITION BY Order_Id, Ref_Num)
            > count(Ref_Num) OVER (PARTITION BY Order_Id) AS wins_Ref_Num,
        2 * count(Order_Date) OVER (PARTITION BY Order_Id, Order_Date)
            > count(Order_Date) OVER (PARTITION BY Order_Id) AS wins_Order_Date,
        2 * count(Year) OVER (PARTITION BY Order_Id, Year)
            > count(Year) OVER (PARTITION BY Order_Id) AS wins_Year,
        2 * count(Month) OVER (PARTITION BY Order_Id, Month)
            > count(Month) OVER (PARTITION BY Order_Id) AS wins_Month,
        2 * count(Item_Name) OVER (PARTITION BY Item_Id, Item_Name)
            > count(Item_Name) OVER (PARTITION BY Item_Id) AS wins_Item_Name,
        2 * count(Category) OVER (PARTITION BY Item_Id, Category)
            > count(Category) OVER (PARTITION BY Item_Id) AS wins_Category,
        2 * count(User_Name) OVER (PARTITION BY Cust_Id, User_Name)
            > count(User_Name) OVER (PARTITION BY Cust_Id) AS wins_User_Name,
        2 * count(Gender) OVER (PARTITION BY Cust_Id, Gender)
            > count(Gender) OVER (PARTITION BY Cust_Id) AS wins_Gender,
        2 * count(State) OVER (PARTITION BY Zip, State)
            > count(State) OVER (PARTITION BY Zip) AS wins_State,
        2 * count(County) OVER (PARTITION BY Zip, County)
            > count(County) OVER (PARTITION BY Zip) AS wins_County,
        2 * count(City) OVER (PARTITION BY Zip, City)
            > count(City) OVER (PARTITION BY Zip) AS wins_City,
        2 * count(Place_Name) OVER (PARTITION BY Zip, Place_Name)
            > count(Place_Name) OVER (PARTITION BY Zip) AS wins_Place_Name,
        2 * count(Region) OVER (PARTITION BY Zip, Region)
            > count(Region) OVER (PARTITION BY Zip) AS wins_Region
    FROM (${plans/source_sales_load})
),
proposed AS (
    SELECT *,
        max(Ref_Num) FILTER (wins_Ref_Num AND Order_Id IS NOT NULL)
            OVER (PARTITION BY Order_Id) AS usual_Ref_Num,
        max(Order_Date) FILTER (wins_Order_Date AND Order_Id IS NOT NULL)
            OVER (PARTITION BY Order_Id) AS usual_Order_Date,
        max(Year) FILTER (wins_Year AND Order_Id IS NOT NULL)
            OVER (PARTITION BY Order_Id) AS usual_Year,
        max(Month) FILTER (wins_Month AND Order_Id IS NOT NULL)
            OVER (PARTITION BY Order_Id) AS usual_Month,
        max(Item_Name) FILTER (wins_Item_Name AND Item_Id IS NOT NULL)
            OVER (PARTITION BY Item_Id) AS usual_Item_Name,
        max(Category) FILTER (wins_Category AND Item_Id IS NOT NULL)
            OVER (PARTITION BY Item_Id) AS usual_Category,
        max(User_Name) FILTER (wins_User_Name AND Cust_Id IS NOT NULL)
            OVER (PARTITION BY Cust_Id) AS usual_User_Name,
        max(Gender) FILTER (wins_Gender AND Cust_Id IS NOT NULL)
            OVER (PARTITION BY Cust_Id) AS usual_Gender,
        max(State) FILTER (wins_State AND Zip IS NOT NULL)
            OVER (PARTITION BY Zip) AS usual_State,
        max(County) FILTER (wins_County AND Zip IS NOT NULL)
            OVER (PARTITION BY Zip) AS usual_County,
        max(City) FILTER (wins_City AND Zip IS NOT NULL)
            OVER (PARTITION BY Zip) AS usual_City,
        max(Place_Name) FILTER (wins_Place_Name AND Zip IS NOT NULL)
            OVER (PARTITION BY Zip) AS usual_Place_Name,
        max(Region) FILTER (wins_Region AND Zip IS NOT NULL)
            OVER (PARTITION BY Zip) AS usual_Region
    FROM voted
),
filled AS (
    SELECT
        Order_Id, coalesce(Ref_Num, usual_Ref_Num) AS Ref_Num,
        coalesce(Order_Date, usual_Order_Date) AS Order_Date, Status,
        coalesce(Year, usual_Year) AS Year, coalesce(Month, usual_Month) AS Month, Item_Id,
        coalesce(Item_Name, usual_Item_Name) AS Item_Name,
        coalesce(Category, usual_Category) AS Category, Cust_Id,
        coalesce(User_Name, usual_User_Name) AS User_Name, coalesce(Gender, usual_Gender) AS Gender,
        coalesce(State, usual_State) AS State, coalesce(County, usual_County) AS County,
        coalesce(City, usual_City) AS City, coalesce(Place_Name, usual_Place_Name) AS Place_Name,
        Zip, coalesce(Region, usual_Region) AS Region, Age, Discount_Amount, Price, Qty_Ordered,
        Total, Value, Discount_Percent,
        nullif(concat_ws(',',
            if(p.Ref_Num IS NULL AND usual_Ref_Num IS NOT NULL, 'Ref_Num', NULL),
            if(p.Order_Date IS NULL AND usual_Order_Date IS NOT NULL, 'Order_Date', NULL),
            if(p.Year IS NULL AND usual_Year IS NOT NULL, 'Year', NULL),
            if(p.Month IS NULL AND usual_Month IS NOT NULL, 'Month', NULL),
            if(p.Item_Name IS NULL AND usual_Item_Name IS NOT NULL, 'Item_Name', NULL),
            if(p.Category IS NULL AND usual_Category IS NOT NULL, 'Category', NULL),
            if(p.User_Name IS NULL AND usual_User_Name IS NOT NULL, 'User_Name', NULL),
            if(p.Gender IS NULL AND usual_Gender IS NOT NULL, 'Gender', NULL),
            if(p.State IS NULL AND usual_State IS NOT NULL, 'State', NULL),
            if(p.County IS NULL AND usual_County IS NOT NULL, 'County', NULL),
            if(p.City IS NULL AND usual_City IS NOT NULL, 'City', NULL),
            if(p.Place_Name IS NULL AND usual_Place_Name IS NOT NULL, 'Place_Name', NULL),
            if(p.Region IS NULL AND usual_Region IS NOT NULL, 'Region', NULL)
        ), '') AS filled_columns
    FROM (FROM proposed WHERE NOT ${plans/has_all_keys}) p
)
SELECT *, ${plans/has_all_keys} AS recovered FROM filled
