-- Recency, frequency and spend of each customer.
SELECT Cust_Id, (max(max(Order_Date)) OVER () - max(Order_Date))::INTEGER AS recency_days,
    count(DISTINCT Order_Id) AS order_count, coalesce(sum(Total), 0)::DECIMAL(28, 2) AS revenue
FROM (${plans/source_sales_load})
WHERE Cust_Id IS NOT NULL AND Order_Id IS NOT NULL AND Order_Date IS NOT NULL
GROUP BY Cust_Id
