SELECT file_name, sum(strlen(line_text) + 1)::BIGINT AS size_bytes, count(*) AS line_count,
    count(*) FILTER (line_no <> 1 AND line_text <> '') AS data_lines
FROM sales_csv
GROUP BY file_name
