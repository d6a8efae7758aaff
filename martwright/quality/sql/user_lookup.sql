SELECT user_name AS User_Name, min(cust_id) AS Cust_Id
FROM sales_export
WHERE user_name = 'bulkdesk'
GROUP BY user_name
