WITH facts AS (
    SELECT *, coalesce(latest < DATE '2022-01-01', false) AS is_old
    FROM stored_fact
    LEFT JOIN (SELECT purchase_id, max(order_date) AS latest FROM stored_orders GROUP BY ALL)
        USING (purchase_id)
),
uses (table_name, id, is_old) AS (
    SELECT 'stored_orders', purchase_id, is_old FROM facts
    UNION ALL SELECT 'stored_items', product_id, is_old FROM facts
    UNION ALL SELECT 'stored_customers', user_id, is_old FROM facts
    UNION ALL SELECT 'stored_address', add_id, is_old FROM facts
    UNION ALL SELECT 'stored_region', region_id, is_old FROM facts
),
members (table_name, id) AS (
    SELECT 'stored_orders', purchase_id FROM stored_orders
    UNION ALL SELECT 'stored_items', product_id FROM stored_items
    UNION ALL SELECT 'stored_customers', user_id FROM stored_customers
    UNION ALL SELECT 'stored_address', add_id FROM stored_address
    UNION ALL SELECT 'stored_region', region_id FROM stored_region
),
marked AS (
    FROM members LEFT JOIN (
        SELECT table_name, id, bool_or(is_old) AS any_old, bool_and(is_old) AS all_old
        FROM uses GROUP BY ALL
    ) USING (table_name, id)
),
placed (table_name, place, id, total) AS (
    SELECT 'stored_fact', if(is_old, 'archive', 'live'), sales_id, total FROM facts
    UNION ALL SELECT table_name, 'archive', id, NULL FROM marked WHERE any_old
    UNION ALL SELECT table_name, 'live', id, NULL FROM marked WHERE all_old IS NOT TRUE
)
SELECT table_name, place, count(id) AS row_count, count(DISTINCT id) AS distinct_ids,
    if(table_name = 'stored_fact', coalesce(sum(total), 0), NULL)::DECIMAL(28, 2) AS sum_total
FROM (
    SELECT 'stored_' || name AS table_name, unnest(['live', 'archive']) AS place
    FROM unnest(['fact', 'orders', 'items', 'customers', 'address', 'region']) AS names (name)
)
LEFT JOIN placed USING (table_name, place)
GROUP BY table_name, place
