WITH entries AS (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM (${reports/basket_entries}))
SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_orders, a.n AS orders_a,
    b.n AS orders_b, count(*) / a.n AS confidence_a_to_b, count(*) / b.n AS confidence_b_to_a,
    count(*) * (SELECT count(DISTINCT basket) FROM entries) / (a.n * b.n) AS lift
FROM entries a JOIN entries b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.n, b.n
HAVING count(*) >= 3
