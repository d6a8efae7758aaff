SELECT Year, Month, count(*) AS member_count, count(DISTINCT Order_Id) AS order_count,
    min(Purchase_Id) AS first_purchase_id, max(Purchase_Id) AS last_purchase_id
FROM (${plans/dim_orders_build})
GROUP BY Year, Month
