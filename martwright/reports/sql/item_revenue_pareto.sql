WITH ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(revenue) OVER best_first AS so_far,
        sum(revenue) OVER () AS overall
    FROM (
        SELECT item_id, sum(total)::DECIMAL(28, 2) AS revenue
        FROM stored_fact JOIN stored_items USING (product_id)
        WHERE item_id IS NOT NULL
        GROUP BY item_id
        HAVING revenue > 0
    )
    WINDOW best_first AS (ORDER BY revenue DESC, item_id)
)
SELECT item_id AS Item_Id, revenue, position, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
    CASE
        WHEN so_far - revenue < overall * 0.80 THEN 'A'
        WHEN so_far - revenue < overall * 0.95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
