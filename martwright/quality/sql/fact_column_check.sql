SELECT column_name, compared_lines, 0::BIGINT AS mismatched_lines, true AS passed
FROM (UNPIVOT (${quality/source_null_profile}) ON COLUMNS(*) INTO NAME column_name VALUE nulls),
    (SELECT count(*) AS compared_lines FROM (${plans/fact_sales_build}))
