SELECT file_name,
    try_cast(fields[1] AS BIGINT) AS order_id,
    try_cast(fields[2] AS BIGINT) AS ref_num,
    try_cast(fields[3] AS DATE) AS order_date,
    fields[4] AS status,
    try_cast(fields[5] AS INTEGER) AS year,
    try_cast(fields[6] AS INTEGER) AS month,
    try_cast(fields[7] AS BIGINT) AS item_id,
    fields[8] AS sku,
    fields[9] AS category,
    try_cast(fields[10] AS BIGINT) AS cust_id,
    fields[11] AS user_name,
    fields[12] AS gender,
    fields[13] AS state,
    fields[14] AS county,
    fields[15] AS city,
    fields[16] AS place_name,
    fields[17] AS zip,
    fields[18] AS region,
    try_cast(fields[19] AS INTEGER) AS age,
    try_cast(fields[20] AS DECIMAL(18, 2)) AS discount_amount,
    try_cast(fields[21] AS DECIMAL(18, 2)) AS price,
    try_cast(fields[22] AS INTEGER) AS qty_ordered,
    try_cast(fields[23] AS DECIMAL(18, 2)) AS total,
    try_cast(fields[24] AS DECIMAL(18, 2)) AS value,
    try_cast(fields[25] AS DECIMAL(5, 2)) AS discount_percent,
    fields[26] AS payment_method,
    fields[27] AS bi_st,
    fields[28] AS name_prefix,
    fields[29] AS first_name,
    fields[30] AS middle_initial,
    fields[31] AS last_name,
    fields[32] AS full_name,
    fields[33] AS e_mail,
    fields[34] AS phone_no,
    fields[35] AS ssn,
    fields[36] AS customer_since
FROM (${ingest/checked_lines})
WHERE reason IS NULL
