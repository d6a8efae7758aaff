SELECT file_name, line_no, line_text, reason, bad_column
FROM (${ingest/checked_lines})
WHERE reason IS NOT NULL
