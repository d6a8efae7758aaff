-- The newest change of each order line, in the mart's terms.
SELECT ${plans/mart_columns}, change_id
FROM sales_feed
WHERE order_id IS NOT NULL AND item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, item_id ORDER BY changed_at DESC, change_id DESC
) = 1
