WITH usual AS (
    SELECT [
        'order_id', 'ref_num', 'order_date', 'status', 'year', 'month', 'item_id', 'sku',
        'category', 'cust_id', 'user_name', 'gender', 'state', 'county', 'city', 'place_name',
        'zip', 'region', 'age', 'discount_amount', 'price', 'qty_ordered', 'total', 'value',
        'discount_percent', 'payment_method', 'bi_st', 'name_prefix', 'first_name',
        'middle_initial', 'last_name', 'full_name', 'e_mail', 'phone_no', 'ssn',
        'customer_since'
    ] AS column_names, [
        'order_id', 'ref_num', 'order_date', 'status', 'year', 'month', 'item_id', 'sku',
        'category', 'cust_id', 'User Name', 'Gender', 'State', 'County', 'City', 'Place Name',
        'Zip', 'Region', 'age', 'discount_amount', 'price', 'qty_ordered', 'total', 'value',
        'Discount_Percent', 'payment_method', 'bi_st', 'Name Prefix', 'First Name',
        'Middle Initial', 'Last Name', 'full_name', 'E Mail', 'Phone_No', 'SSN',
        'Customer Since'
    ] AS spellings
),
headers AS (
    SELECT file_name, line_text, fields, [
        column_names[i] FOR i IN range(1, 37)
        IF lower(fields[i]) IS DISTINCT FROM lower(spellings[i])
    ] AS misplaced
    FROM (${ingest/csv_fields}), usual
    WHERE line_no = 1
)
SELECT file_name,
    CASE
        WHEN line_text IS NULL OR trim(line_text, ' ') = '' THEN 'missing'
        WHEN len(fields) <> 36 THEN 'field_count'
        WHEN len(misplaced) > 0 THEN 'other_names'
        ELSE 'expected'
    END AS verdict,
    CASE WHEN verdict = 'other_names' THEN array_to_string(misplaced, ',') END AS misplaced_columns
FROM (SELECT DISTINCT file_name FROM sales_csv) LEFT JOIN headers USING (file_name)
