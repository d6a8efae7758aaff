WITH counts (table_name, rows_before, kept, orphan_ids) AS (
    SELECT 'fact_sales', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM stored_fact)), 0
    FROM stored_fact
    UNION ALL
    SELECT 'dim_orders', count(*), count(DISTINCT purchase_id), (
        SELECT count(DISTINCT purchase_id)
        FROM stored_fact ANTI JOIN stored_orders USING (purchase_id)
    )
    FROM stored_orders
    UNION ALL
    SELECT 'dim_items', count(*), count(DISTINCT product_id), (
        SELECT count(DISTINCT product_id)
        FROM stored_fact ANTI JOIN stored_items USING (product_id)
    )
    FROM stored_items
    UNION ALL
    SELECT 'dim_customers', count(*), count(DISTINCT user_id), (
        SELECT count(DISTINCT user_id)
        FROM stored_fact ANTI JOIN stored_customers USING (user_id)
    )
    FROM stored_customers
    UNION ALL
    SELECT 'dim_address', count(*), count(DISTINCT add_id), (
        SELECT count(DISTINCT add_id)
        FROM stored_fact ANTI JOIN stored_address USING (add_id)
    )
    FROM stored_address
    UNION ALL
    SELECT 'dim_region', count(*), count(DISTINCT region_id), (
        SELECT count(DISTINCT region_id)
        FROM stored_fact ANTI JOIN stored_region USING (region_id)
    )
    FROM stored_region
)
SELECT table_name, rows_before, rows_before - kept AS repeats_removed,
    orphan_ids AS placeholders_added, kept + orphan_ids AS rows_after
FROM counts
