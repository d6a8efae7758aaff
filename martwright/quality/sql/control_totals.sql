-- The control figures of a table `lines`.
SELECT check_name, group_value, coalesce(figure, 0)::DECIMAL(28, 2) AS figure
FROM (
    SELECT 'sum_total', NULL::VARCHAR, sum(Total) FROM lines
    UNION ALL SELECT 'sum_discount_amount', NULL, sum(Discount_Amount) FROM lines
    UNION ALL SELECT 'sum_qty_ordered', NULL, sum(Qty_Ordered)::BIGINT FROM lines
    UNION ALL SELECT 'row_count', NULL, count(*) FROM lines
    UNION ALL SELECT 'year_count', NULL, count(Year) FROM lines
    UNION ALL SELECT 'state_count', NULL, count(State) FROM lines
    UNION ALL SELECT 'rows_by_gender', Gender, count(*) FROM lines GROUP BY Gender
    UNION ALL SELECT 'count_by_year', Year::VARCHAR, count(Year) FROM lines GROUP BY Year
    UNION ALL SELECT 'count_by_state', State, count(State) FROM lines GROUP BY State
) figures (check_name, group_value, figure)
