WITH RECURSIVE entries AS (${reports/basket_entries}),
overall AS (SELECT count(DISTINCT basket) AS orders FROM entries),
held (items, basket, n) AS (
    SELECT [item], basket, count(*) OVER (PARTITION BY item) FROM entries
    UNION ALL
    SELECT list_append(items, item), basket, count(*) OVER (PARTITION BY items, item)
    FROM held JOIN entries USING (basket)
    WHERE item > items[-1] AND n >= 5 AND 2000 * n >= (SELECT orders FROM overall)
)
SELECT DISTINCT array_to_string(items, ',') AS item_ids, len(items)::INTEGER AS set_size,
    n AS order_count, n / orders AS support
FROM held, overall
WHERE len(items) > 1 AND n >= 5 AND 2000 * n >= orders
