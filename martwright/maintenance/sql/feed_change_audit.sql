WITH changes AS (
    SELECT *, lag(change_id) OVER (
        PARTITION BY order_id, item_id ORDER BY changed_at, change_id
    ) AS previous_id
    FROM (SELECT DISTINCT * FROM sales_feed WHERE order_id IS NOT NULL AND item_id IS NOT NULL)
),
predecessors AS (
    SELECT c.change_id AS successor, p.* FROM changes c JOIN changes p ON p.change_id = c.previous_id
    UNION ALL BY NAME
    SELECT c.change_id AS successor, e.*
    FROM changes c JOIN sales_export e USING (order_id, item_id)
    WHERE c.previous_id IS NULL
),
compared AS (
    SELECT c.change_id, c.order_id, c.item_id, count(successor) AS n, concat_ws(',',
        if(bool_or(c.order_id IS NOT DISTINCT FROM p.order_id), NULL, 'order_id'),
        if(bool_or(c.ref_num IS NOT DISTINCT FROM p.ref_num), NULL, 'ref_num'),
        if(bool_or(c.order_date IS NOT DISTINCT FROM p.order_date), NULL, 'order_date'),
        if(bool_or(c.status IS NOT DISTINCT FROM p.status), NULL, 'status'),
        if(bool_or(c.year IS NOT DISTINCT FROM p.year), NULL, 'year'),
        if(bool_or(c.month IS NOT DISTINCT FROM p.month), NULL, 'month'),
        if(bool_or(c.item_id IS NOT DISTINCT FROM p.item_id), NULL, 'item_id'),
        if(bool_or(c.sku IS NOT DISTINCT FROM p.sku), NULL, 'sku'),
        if(bool_or(c.category IS NOT DISTINCT FROM p.category), NULL, 'category'),
        if(bool_or(c.cust_id IS NOT DISTINCT FROM p.cust_id), NULL, 'cust_id'),
        if(bool_or(c.user_name IS NOT DISTINCT FROM p.user_name), NULL, 'user_name'),
        if(bool_or(c.gender IS NOT DISTINCT FROM p.gender), NULL, 'gender'),
        if(bool_or(c.state IS NOT DISTINCT FROM p.state), NULL, 'state'),
        if(bool_or(c.county IS NOT DISTINCT FROM p.county), NULL, 'county'),
        if(bool_or(c.city IS NOT DISTINCT FROM p.city), NULL, 'city'),
        if(bool_or(c.place_name IS NOT DISTINCT FROM p.place_name), NULL, 'place_name'),
        if(bool_or(c.zip IS NOT DISTINCT FROM p.zip), NULL, 'zip'),
        if(bool_or(c.region IS NOT DISTINCT FROM p.region), NULL, 'region'),
        if(bool_or(c.age IS NOT DISTINCT FROM p.age), NULL, 'age'),
        if(bool_or(c.discount_amount IS NOT DISTINCT FROM p.discount_amount),
            NULL, 'discount_amount'),
        if(bool_or(c.price IS NOT DISTINCT FROM p.price), NULL, 'price'),
        if(bool_or(c.qty_ordered IS NOT DISTINCT FROM p.qty_ordered), NULL, 'qty_ordered'),
        if(bool_or(c.total IS NOT DISTINCT FROM p.total), NULL, 'total'),
        if(bool_or(c.value IS NOT DISTINCT FROM p.value), NULL, 'value'),
        if(bool_or(c.discount_percent IS NOT DISTINCT FROM p.discount_percent),
            NULL, 'discount_percent')
    ) AS changed
    FROM changes c LEFT JOIN predecessors p ON successor = c.change_id
    GROUP BY c.change_id, c.order_id, c.item_id
)
SELECT change_id, order_id AS Order_Id, item_id AS Item_Id,
    CASE WHEN n = 0 THEN 'insert' WHEN changed = '' THEN 'no_change' ELSE 'update' END AS kind,
    CASE WHEN kind = 'update' THEN changed END AS changed_columns
FROM compared
