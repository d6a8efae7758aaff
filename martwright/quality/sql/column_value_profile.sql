WITH lines AS (${plans/source_sales_load}),
frequencies (column_name, text, n, rank) AS (
    SELECT 'order_id', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Order_Id AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'ref_num', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Ref_Num AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'order_date', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Order_Date AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'status', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Status AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'year', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Year AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'month', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Month AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'item_id', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Item_Id AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'sku', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Item_Name AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'category', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Category AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'cust_id', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Cust_Id AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'user_name', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT User_Name AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'gender', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Gender AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'state', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT State AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'county', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT County AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'city', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT City AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'place_name', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Place_Name AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'zip', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Zip AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'region', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Region AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'age', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Age AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'discount_amount', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Discount_Amount AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'price', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Price AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'qty_ordered', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Qty_Ordered AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'total', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Total AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'value', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Value AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
    UNION ALL
    SELECT 'discount_percent', v::VARCHAR, count(v), rank() OVER (ORDER BY v)
    FROM (SELECT Discount_Percent AS v FROM lines UNION ALL SELECT NULL) GROUP BY v
)
SELECT column_name, sum(n)::BIGINT AS value_count, count(text) AS distinct_count,
    arg_min(text, rank) AS min_value, arg_max(text, rank) AS max_value,
    first(text ORDER BY n DESC, rank) AS top_value, max(n) AS top_count
FROM frequencies
GROUP BY column_name
