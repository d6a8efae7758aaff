-- Each archived line with the list of its fields; an empty field is null.
SELECT *, [
    nullif(
        CASE WHEN starts_with(field, '"')
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
            ELSE field
        END,
        ''
    )
    FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
] AS fields
FROM sales_csv
