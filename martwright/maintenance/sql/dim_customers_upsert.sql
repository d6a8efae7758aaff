WITH incoming AS (SELECT DISTINCT Cust_Id, User_Name, Gender FROM (${plans/source_sales_load})),
compared AS (
    SELECT *, EXISTS (
        SELECT 1 FROM incoming i
        WHERE i.Cust_Id IS NOT DISTINCT FROM s.cust_id
            AND i.User_Name IS NOT DISTINCT FROM s.user_name
            AND i.Gender IS NOT DISTINCT FROM s.gender
    ) AS seen
    FROM stored_customers s
)
SELECT cust_id AS Cust_Id, user_name AS User_Name, gender AS Gender,
    if(seen, DATE '2025-01-01', load_date) AS LOAD_DATE, tgt_created_date AS TGT_CREATED_DATE,
    tgt_modified_date AS TGT_MODIFIED_DATE, user_id AS User_Id, user_id AS stored_user_id,
    if(seen, 'seen', 'untouched') AS action
FROM compared
UNION ALL
SELECT *, DATE '2025-01-01', DATE '2025-01-01', DATE '2025-01-01',
    (SELECT coalesce(max(user_id), 0) FROM stored_customers)
    + row_number() OVER (ORDER BY Cust_Id NULLS FIRST, User_Name NULLS FIRST, Gender NULLS FIRST),
    NULL, 'inserted'
FROM (SELECT * FROM incoming EXCEPT SELECT cust_id, user_name, gender FROM stored_customers)
