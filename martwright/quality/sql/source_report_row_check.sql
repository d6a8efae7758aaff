-- A sound build loses all copies of the lines with a null key, and nothing else.
SELECT *, count(*) AS source_copies, 0::BIGINT AS report_copies
FROM (${plans/source_sales_load})
WHERE NOT ${plans/has_all_keys}
GROUP BY ALL
