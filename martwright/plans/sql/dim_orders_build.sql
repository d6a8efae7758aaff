SELECT *,
    DATE '2025-01-01' AS LOAD_DATE,
    DATE '2025-01-01' AS TGT_CREATED_DATE,
    DATE '2025-01-01' AS TGT_MODIFIED_DATE,
    row_number() OVER (
        ORDER BY Order_Date NULLS FIRST, Order_Id NULLS FIRST, Ref_Num NULLS FIRST,
            Status NULLS FIRST, Year NULLS FIRST, Month NULLS FIRST
    ) AS Purchase_Id
FROM (
    SELECT DISTINCT Order_Id, Ref_Num, Order_Date, Status, Year, Month
    FROM (${plans/source_sales_load})
)
