WITH daily AS (
    SELECT Cust_Id, Order_Date, [State, County, City, Place_Name, Zip] AS address
    FROM (${plans/source_sales_load})
    WHERE Cust_Id IS NOT NULL AND Order_Date IS NOT NULL AND list_count(address) = 5
    GROUP BY Cust_Id, Order_Date, address
    QUALIFY row_number() OVER (PARTITION BY Cust_Id, Order_Date ORDER BY count(*) DESC, address) = 1
),
moves AS (
    SELECT * FROM daily
    QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY Cust_Id ORDER BY Order_Date)
)
SELECT Cust_Id, (row_number() OVER in_time)::INTEGER AS version, address[1] AS State,
    address[2] AS County, address[3] AS City, address[4] AS Place_Name, address[5] AS Zip,
    Order_Date AS valid_from, lead(Order_Date) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM moves
WINDOW in_time AS (PARTITION BY Cust_Id ORDER BY Order_Date)
