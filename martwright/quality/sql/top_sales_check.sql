WITH lines AS (${plans/source_sales_load}),
ranked AS (
    SELECT side, row_number() OVER (
        PARTITION BY side
        ORDER BY Total DESC NULLS LAST, Item_Name NULLS FIRST, Qty_Ordered, Category NULLS FIRST
    )::INTEGER AS position, Item_Name, Qty_Ordered, Category, Total
    FROM (
        SELECT 'source' AS side, * FROM lines
        UNION ALL SELECT 'target', * FROM lines WHERE ${plans/has_all_keys}
    )
    QUALIFY position <= 10
)
SELECT a.*, b.side IS NOT NULL AS sides_agree
FROM ranked a
LEFT JOIN ranked b
    ON a.side <> b.side AND a.position = b.position AND a.Qty_Ordered = b.Qty_Ordered
    AND a.Item_Name IS NOT DISTINCT FROM b.Item_Name
    AND a.Category IS NOT DISTINCT FROM b.Category AND a.Total IS NOT DISTINCT FROM b.Total
