SELECT *,
    DATE '2025-01-01' AS LOAD_DATE,
    DATE '2025-01-01' AS TGT_CREATED_DATE,
    DATE '2025-01-01' AS TGT_MODIFIED_DATE,
    row_number() OVER (
        ORDER BY Region NULLS FIRST
    ) AS Region_Id
FROM (
    SELECT DISTINCT Region
    FROM (${plans/source_sales_load})
)
