SELECT *,
    DATE '2025-01-01' AS LOAD_DATE,
    DATE '2025-01-01' AS TGT_CREATED_DATE,
    DATE '2025-01-01' AS TGT_MODIFIED_DATE,
    row_number() OVER (
        ORDER BY Cust_Id NULLS FIRST, User_Name NULLS FIRST, Gender NULLS FIRST
    ) AS User_Id
FROM (
    SELECT DISTINCT Cust_Id, User_Name, Gender
    FROM (${plans/source_sales_load})
)
