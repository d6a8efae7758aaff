WITH files AS (
    SELECT file_name, count(*) AS data_lines, list(line_text ORDER BY line_text) AS content
    FROM sales_csv
    WHERE line_no <> 1 AND line_text <> ''
    GROUP BY file_name
)
SELECT file_name, data_lines, min(file_name) OVER (PARTITION BY content) AS original_file,
    file_name <> original_file AS is_resent
FROM files
