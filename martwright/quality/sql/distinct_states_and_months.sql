WITH lines AS (${plans/source_sales_load})
SELECT 'State' AS column_name, State AS column_value FROM lines
UNION
SELECT 'Month', Month::VARCHAR FROM lines
