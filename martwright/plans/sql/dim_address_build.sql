SELECT *,
    DATE '2025-01-01' AS LOAD_DATE,
    DATE '2025-01-01' AS TGT_CREATED_DATE,
    DATE '2025-01-01' AS TGT_MODIFIED_DATE,
    row_number() OVER (
        ORDER BY State NULLS FIRST, County NULLS FIRST, City NULLS FIRST,
            Place_Name NULLS FIRST, Zip NULLS FIRST
    ) AS Add_Id
FROM (
    SELECT DISTINCT State, County, City, Place_Name, Zip
    FROM (${plans/source_sales_load})
)
