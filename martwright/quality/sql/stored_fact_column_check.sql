WITH compared AS (
    SELECT s.sales_id IS NULL AS is_unstaged,
        o.Purchase_Id IS NULL OR o.Order_Id IS DISTINCT FROM s.Order_Id AS Order_Id,
        o.Purchase_Id IS NULL OR o.Ref_Num IS DISTINCT FROM s.Ref_Num AS Ref_Num,
        o.Purchase_Id IS NULL OR o.Order_Date IS DISTINCT FROM s.Order_Date AS Order_Date,
        o.Purchase_Id IS NULL OR o.Status IS DISTINCT FROM s.Status AS Status,
        o.Purchase_Id IS NULL OR o.Year IS DISTINCT FROM s.Year AS Year,
        o.Purchase_Id IS NULL OR o.Month IS DISTINCT FROM s.Month AS Month,
        i.Product_Id IS NULL OR i.Item_Id IS DISTINCT FROM s.Item_Id AS Item_Id,
        i.Product_Id IS NULL OR i.Item_Name IS DISTINCT FROM s.Item_Name AS Item_Name,
        i.Product_Id IS NULL OR i.Category IS DISTINCT FROM s.Category AS Category,
        c.User_Id IS NULL OR c.Cust_Id IS DISTINCT FROM s.Cust_Id AS Cust_Id,
        c.User_Id IS NULL OR c.User_Name IS DISTINCT FROM s.User_Name AS User_Name,
        c.User_Id IS NULL OR c.Gender IS DISTINCT FROM s.Gender AS Gender,
        a.Add_Id IS NULL OR a.State IS DISTINCT FROM s.State AS State,
        a.Add_Id IS NULL OR a.County IS DISTINCT FROM s.County AS County,
        a.Add_Id IS NULL OR a.City IS DISTINCT FROM s.City AS City,
        a.Add_Id IS NULL OR a.Place_Name IS DISTINCT FROM s.Place_Name AS Place_Name,
        a.Add_Id IS NULL OR a.Zip IS DISTINCT FROM s.Zip AS Zip,
        r.Region_Id IS NULL OR r.Region IS DISTINCT FROM s.Region AS Region,
        f.Age IS DISTINCT FROM s.Age AS Age,
        f.Discount_Amount IS DISTINCT FROM s.Discount_Amount AS Discount_Amount,
        f.Price IS DISTINCT FROM s.Price AS Price,
        f.Qty_Ordered IS DISTINCT FROM s.Qty_Ordered AS Qty_Ordered,
        f.Total IS DISTINCT FROM s.Total AS Total,
        f.Value IS DISTINCT FROM s.Value AS Value,
        f.Discount_Percent IS DISTINCT FROM s.Discount_Percent AS Discount_Percent
    FROM stored_fact f
    LEFT JOIN stored_staging s ON s.sales_id = f.sales_id
    LEFT JOIN stored_orders o ON o.purchase_id = f.purchase_id
    LEFT JOIN stored_items i ON i.product_id = f.product_id
    LEFT JOIN stored_customers c ON c.user_id = f.user_id
    LEFT JOIN stored_address a ON a.add_id = f.add_id
    LEFT JOIN stored_region r ON r.region_id = f.region_id
),
counted AS (
    SELECT count(nullif(is_unstaged OR COLUMNS(* EXCLUDE (is_unstaged)), false)) FROM compared
)
SELECT column_name, (SELECT count(*) FROM compared) AS compared_lines, mismatched_lines,
    mismatched_lines = 0 AS passed
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME column_name VALUE mismatched_lines)
