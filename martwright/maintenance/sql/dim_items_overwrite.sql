WITH latest AS (
    SELECT item_id, sku AS new_name, category AS new_category
    FROM sales_feed
    WHERE item_id IS NOT NULL AND sku IS NOT NULL AND category IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1
),
compared AS (
    SELECT *, new_name IS NOT NULL
        AND (item_name IS DISTINCT FROM new_name OR category IS DISTINCT FROM new_category) AS stale
    FROM stored_items LEFT JOIN latest USING (item_id)
)
SELECT item_id AS Item_Id, if(stale, new_name, item_name) AS Item_Name,
    if(stale, new_category, category) AS Category,
    if(stale, DATE '2025-03-01', load_date) AS LOAD_DATE, tgt_created_date AS TGT_CREATED_DATE,
    if(stale, DATE '2025-03-01', tgt_modified_date) AS TGT_MODIFIED_DATE,
    product_id AS Product_Id, if(stale, 'updated', 'unchanged') AS action
FROM compared
UNION ALL
SELECT *, DATE '2025-03-01', DATE '2025-03-01', DATE '2025-03-01',
    (SELECT coalesce(max(product_id), 0) FROM stored_items) + row_number() OVER (ORDER BY item_id),
    'inserted'
FROM latest ANTI JOIN stored_items USING (item_id)
