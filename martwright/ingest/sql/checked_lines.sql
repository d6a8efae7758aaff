-- Each data line with its fields, and the reason why it is unsound if it is.
WITH patterns (whole, money, day) AS (
    VALUES ('-?[0-9]+', '-?[0-9]+(\.[0-9]{1,2})?', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
tested AS (
    SELECT lines.*, CASE
        WHEN len(fields) <> 36 THEN NULL
        WHEN NOT regexp_full_match(fields[1], whole)
            OR (fields[1] IS NOT NULL AND try_cast(fields[1] AS BIGINT) IS NULL)
            THEN 'order_id'
        WHEN NOT regexp_full_match(fields[2], whole)
            OR (fields[2] IS NOT NULL AND try_cast(fields[2] AS BIGINT) IS NULL)
            THEN 'ref_num'
        WHEN NOT regexp_full_match(fields[3], day)
            OR (fields[3] IS NOT NULL AND try_cast(fields[3] AS DATE) IS NULL)
            THEN 'order_date'
        WHEN NOT regexp_full_match(fields[5], whole)
            OR (fields[5] IS NOT NULL AND try_cast(fields[5] AS INTEGER) IS NULL)
            THEN 'year'
        WHEN NOT regexp_full_match(fields[6], whole)
            OR (fields[6] IS NOT NULL AND try_cast(fields[6] AS INTEGER) IS NULL)
            THEN 'month'
        WHEN NOT regexp_full_match(fields[7], whole)
            OR (fields[7] IS NOT NULL AND try_cast(fields[7] AS BIGINT) IS NULL)
            THEN 'item_id'
        WHEN NOT regexp_full_match(fields[10], whole)
            OR (fields[10] IS NOT NULL AND try_cast(fields[10] AS BIGINT) IS NULL)
            THEN 'cust_id'
        WHEN NOT regexp_full_match(fields[19], whole)
            OR (fields[19] IS NOT NULL AND try_cast(fields[19] AS INTEGER) IS NULL)
            THEN 'age'
        WHEN NOT regexp_full_match(fields[20], money)
            OR (fields[20] IS NOT NULL AND try_cast(fields[20] AS DECIMAL(18, 2)) IS NULL)
            THEN 'discount_amount'
        WHEN NOT regexp_full_match(fields[21], money)
            OR (fields[21] IS NOT NULL AND try_cast(fields[21] AS DECIMAL(18, 2)) IS NULL)
            THEN 'price'
        WHEN NOT regexp_full_match(fields[22], whole)
            OR (fields[22] IS NOT NULL AND try_cast(fields[22] AS INTEGER) IS NULL)
            THEN 'qty_ordered'
        WHEN NOT regexp_full_match(fields[23], money)
            OR (fields[23] IS NOT NULL AND try_cast(fields[23] AS DECIMAL(18, 2)) IS NULL)
            THEN 'total'
        WHEN NOT regexp_full_match(fields[24], money)
            OR (fields[24] IS NOT NULL AND try_cast(fields[24] AS DECIMAL(18, 2)) IS NULL)
            THEN 'value'
        WHEN NOT regexp_full_match(fields[25], money)
            OR (fields[25] IS NOT NULL AND try_cast(fields[25] AS DECIMAL(5, 2)) IS NULL)
            THEN 'discount_percent'
    END AS bad_column
    FROM (${ingest/csv_fields}) lines, patterns
    WHERE line_no <> 1
)
SELECT *, CASE
    WHEN trim(line_text, ' ') = '' THEN 'blank'
    WHEN len(fields) <> 36 THEN 'field_count'
    WHEN bad_column IS NOT NULL THEN 'bad_value'
END AS reason
FROM tested
