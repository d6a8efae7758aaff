SELECT *,
    DATE '2025-01-01' AS LOAD_DATE,
    DATE '2025-01-01' AS TGT_CREATED_DATE,
    DATE '2025-01-01' AS TGT_MODIFIED_DATE,
    row_number() OVER (
        ORDER BY Item_Id NULLS FIRST, Item_Name NULLS FIRST, Category NULLS FIRST
    ) AS Product_Id
FROM (
    SELECT DISTINCT Item_Id, Item_Name, Category
    FROM (${plans/source_sales_load})
)
