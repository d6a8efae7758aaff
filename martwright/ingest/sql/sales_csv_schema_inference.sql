WITH lines AS (${ingest/csv_fields}),
cells AS (
    SELECT unnest(range(1, 37)) AS position, unnest(fields) AS text
    FROM lines WHERE line_no <> 1 AND len(fields) = 36
),
kinds AS (
    SELECT position, text, CASE
        WHEN text IS NULL THEN 'empty'
        WHEN regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
            THEN 'integer'
        WHEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') THEN 'decimal'
        WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_cast(text AS DATE) IS NOT NULL THEN 'date'
        ELSE 'text'
    END AS kind
    FROM cells
)
SELECT position::INTEGER AS position,
    (SELECT fields FROM lines WHERE line_no = 1 ORDER BY file_name LIMIT 1)[position]
        AS column_name,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(text AS INTEGER)) FILTER (kind = 'integer') THEN 'int'
        WHEN count(*) FILTER (kind = 'integer') THEN 'bigint'
        WHEN count(*) FILTER (kind IN ('integer', 'decimal')) THEN 'double'
        WHEN count(*) FILTER (kind = 'date') THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (kind = 'empty') AS empty_values,
    count(*) FILTER (kind = 'integer') AS integer_values,
    count(*) FILTER (kind = 'decimal') AS decimal_values,
    count(*) FILTER (kind = 'date') AS date_values,
    count(*) FILTER (kind = 'text') AS text_values
FROM range(1, 37) positions (position) LEFT JOIN kinds USING (position)
GROUP BY position
