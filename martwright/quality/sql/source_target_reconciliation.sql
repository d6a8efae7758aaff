WITH target AS (
    WITH lines AS (SELECT * FROM (${plans/source_sales_load}) WHERE ${plans/has_all_keys})
    ${quality/control_totals}
)
SELECT s.check_name, s.group_value, s.figure AS source_value,
    coalesce(t.figure, 0) AS target_value,
    (source_value - target_value)::DECIMAL(28, 2) AS difference, difference = 0 AS passed
FROM (${quality/source_control_totals}) s
LEFT JOIN target t
    ON s.check_name = t.check_name AND s.group_value IS NOT DISTINCT FROM t.group_value
