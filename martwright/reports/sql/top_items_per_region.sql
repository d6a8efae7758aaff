SELECT region AS Region,
    (row_number() OVER (PARTITION BY region ORDER BY revenue DESC, item_id))::INTEGER AS position,
    item_id AS Item_Id, revenue, units
FROM (
    SELECT region, item_id, coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue,
        coalesce(sum(qty_ordered), 0)::BIGINT AS units
    FROM stored_fact JOIN stored_items USING (product_id) JOIN stored_region USING (region_id)
    WHERE item_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
