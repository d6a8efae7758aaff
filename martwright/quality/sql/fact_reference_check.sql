WITH links (dimension, orphan_rows, orphan_ids, orphan_total, unused_ids) AS (
    SELECT 'stored_orders', count(*), count(DISTINCT purchase_id), sum(total), (
        SELECT count(DISTINCT purchase_id) FROM stored_orders ANTI JOIN stored_fact USING (purchase_id)
    )
    FROM stored_fact ANTI JOIN stored_orders USING (purchase_id)
    UNION ALL
    SELECT 'stored_items', count(*), count(DISTINCT product_id), sum(total), (
        SELECT count(DISTINCT product_id) FROM stored_items ANTI JOIN stored_fact USING (product_id)
    )
    FROM stored_fact ANTI JOIN stored_items USING (product_id)
    UNION ALL
    SELECT 'stored_customers', count(*), count(DISTINCT user_id), sum(total), (
        SELECT count(DISTINCT user_id) FROM stored_customers ANTI JOIN stored_fact USING (user_id)
    )
    FROM stored_fact ANTI JOIN stored_customers USING (user_id)
    UNION ALL
    SELECT 'stored_address', count(*), count(DISTINCT add_id), sum(total), (
        SELECT count(DISTINCT add_id) FROM stored_address ANTI JOIN stored_fact USING (add_id)
    )
    FROM stored_fact ANTI JOIN stored_address USING (add_id)
    UNION ALL
    SELECT 'stored_region', count(*), count(DISTINCT region_id), sum(total), (
        SELECT count(DISTINCT region_id) FROM stored_region ANTI JOIN stored_fact USING (region_id)
    )
    FROM stored_fact ANTI JOIN stored_region USING (region_id)
)
SELECT * REPLACE (coalesce(orphan_total, 0)::DECIMAL(28, 2) AS orphan_total),
    orphan_rows = 0 AS passed
FROM links
