WITH years AS (SELECT year FROM stored_fact JOIN stored_orders USING (purchase_id)),
states AS (SELECT state FROM stored_fact JOIN stored_address USING (add_id))
SELECT check_name, group_value, coalesce(figure, 0)::DECIMAL(28, 2) AS figure
FROM (
    SELECT 'sum_total', NULL::VARCHAR, sum(total) FROM stored_fact
    UNION ALL SELECT 'sum_discount_amount', NULL, sum(discount_amount) FROM stored_fact
    UNION ALL SELECT 'sum_qty_ordered', NULL, sum(qty_ordered)::BIGINT FROM stored_fact
    UNION ALL SELECT 'row_count', NULL, count(*) FROM stored_fact
    UNION ALL SELECT 'year_count', NULL, count(year) FROM years
    UNION ALL SELECT 'count_by_year', year::VARCHAR, count(year) FROM years GROUP BY year
    UNION ALL SELECT 'state_count', NULL, count(state) FROM states
    UNION ALL SELECT 'count_by_state', state, count(state) FROM states GROUP BY state
    UNION ALL
    SELECT 'rows_by_gender', Gender, count(*) FROM (${plans/report_sales_build}) GROUP BY Gender
) figures (check_name, group_value, figure)
