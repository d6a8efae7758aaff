WITH RECURSIVE contacts (cust_id, kind, contact) AS (
    SELECT cust_id, 'mail', lower(trim(e_mail, ' ')) FROM sales_export
    UNION SELECT cust_id, 'phone', regexp_replace(phone_no, '[^0-9]', '', 'g') FROM sales_export
),
links AS (
    SELECT a.cust_id AS one, b.cust_id AS other
    FROM contacts a JOIN contacts b USING (kind, contact)
    WHERE contact <> '' AND a.cust_id <> b.cust_id
),
reached (cust_id, member) AS (
    SELECT DISTINCT cust_id, cust_id FROM sales_export WHERE cust_id IS NOT NULL
    UNION SELECT cust_id, other FROM reached JOIN links ON member = one
)
SELECT cust_id AS Cust_Id, min(member) AS master_cust_id, count(*) AS cluster_size
FROM reached
GROUP BY cust_id
