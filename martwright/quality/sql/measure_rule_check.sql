WITH lines AS (${plans/source_sales_load}),
outcomes (tested_rule, holds, Total) AS (
    SELECT 'value', Value = Price::DECIMAL(28, 2) * Qty_Ordered, Total FROM lines
    UNION ALL
    SELECT 'discount',
        abs(Discount_Amount - Value::DECIMAL(28, 2) * Discount_Percent * 0.01) <= 0.01, Total
    FROM lines
    UNION ALL SELECT 'total', Total = Value::DECIMAL(28, 2) - Discount_Amount, Total FROM lines
    UNION ALL SELECT 'year', Year = year(Order_Date), Total FROM lines
    UNION ALL SELECT 'month', Month = month(Order_Date), Total FROM lines
)
SELECT rule_name, count(*) FILTER (holds) AS passed_lines,
    count(*) FILTER (NOT holds) AS failed_lines,
    count(tested_rule) FILTER (holds IS NULL) AS skipped_lines,
    coalesce(sum(Total) FILTER (NOT holds), 0)::DECIMAL(28, 2) AS failed_total
FROM unnest(['value', 'discount', 'total', 'year', 'month']) rules (rule_name)
LEFT JOIN outcomes ON tested_rule = rule_name
GROUP BY rule_name
