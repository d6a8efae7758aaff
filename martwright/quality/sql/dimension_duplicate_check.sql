WITH members (dimension, natural_key, row_count, min_id, max_id) AS (
    SELECT 'stored_orders',
        concat(order_id, '|', ref_num, '|', order_date, '|', status, '|', year, '|', month),
        count(*), min(purchase_id), max(purchase_id)
    FROM stored_orders GROUP BY order_id, ref_num, order_date, status, year, month
    UNION ALL
    SELECT 'stored_items',
        concat(item_id, '|', item_name, '|', category),
        count(*), min(product_id), max(product_id)
    FROM stored_items GROUP BY item_id, item_name, category
    UNION ALL
    SELECT 'stored_customers',
        concat(cust_id, '|', user_name, '|', gender),
        count(*), min(user_id), max(user_id)
    FROM stored_customers GROUP BY cust_id, user_name, gender
    UNION ALL
    SELECT 'stored_address',
        concat(state, '|', county, '|', city, '|', place_name, '|', zip),
        count(*), min(add_id), max(add_id)
    FROM stored_address GROUP BY state, county, city, place_name, zip
    UNION ALL
    SELECT 'stored_region',
        concat(region),
        count(*), min(region_id), max(region_id)
    FROM stored_region GROUP BY region
)
SELECT * FROM members WHERE row_count > 1
