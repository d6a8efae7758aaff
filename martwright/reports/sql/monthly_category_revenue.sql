WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, category AS Category,
        count(*) AS line_count, count(DISTINCT order_id) AS order_count,
        coalesce(sum(qty_ordered), 0)::BIGINT AS units,
        coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue,
        coalesce(sum(discount_amount), 0)::DECIMAL(28, 2) AS discount
    FROM stored_fact JOIN stored_orders USING (purchase_id) JOIN stored_items USING (product_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, p.revenue AS previous_month_revenue, y.revenue AS year_ago_revenue
FROM months m
LEFT JOIN months p
    ON p.Category IS NOT DISTINCT FROM m.Category
    AND p.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN months y
    ON y.Category IS NOT DISTINCT FROM m.Category
    AND y.order_month = m.order_month - INTERVAL 12 MONTH
