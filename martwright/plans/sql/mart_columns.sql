-- Select list: a raw row in the mart's terms.
order_id AS Order_Id, ref_num AS Ref_Num, order_date AS Order_Date, status AS Status,
year AS Year, month AS Month, item_id AS Item_Id, sku AS Item_Name, category AS Category,
cust_id AS Cust_Id, user_name AS User_Name, gender AS Gender, state AS State, county AS County,
city AS City, place_name AS Place_Name, zip AS Zip, region AS Region, age AS Age,
discount_amount AS Discount_Amount, price AS Price, qty_ordered - 1 AS Qty_Ordered,
total AS Total, value AS Value, discount_percent AS Discount_Percent
