WITH ids (table_name, id) AS (
    SELECT 'stored_fact', sales_id FROM stored_fact
    UNION ALL SELECT 'stored_orders', purchase_id FROM stored_orders
    UNION ALL SELECT 'stored_items', product_id FROM stored_items
    UNION ALL SELECT 'stored_customers', user_id FROM stored_customers
    UNION ALL SELECT 'stored_address', add_id FROM stored_address
    UNION ALL SELECT 'stored_region', region_id FROM stored_region
),
spaced AS (
    SELECT table_name, id, count(*) AS n,
        id - lag(id) OVER (PARTITION BY table_name ORDER BY id) - 1 AS gap
    FROM ids GROUP BY table_name, id
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(id) AS distinct_ids,
    count(*) FILTER (n > 1) AS repeated_ids, min(id) AS min_id, max(id) AS max_id,
    count(*) FILTER (gap > 0) AS gap_count, coalesce(max(gap), 0) AS longest_gap,
    row_count = 0 OR (min_id = 1 AND max_id = row_count AND distinct_ids = row_count) AS passed
FROM unnest([
    'stored_fact', 'stored_orders', 'stored_items', 'stored_customers', 'stored_address',
    'stored_region'
]) stored (table_name)
LEFT JOIN spaced USING (table_name)
GROUP BY table_name
