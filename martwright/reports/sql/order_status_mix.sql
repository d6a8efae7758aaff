SELECT date_trunc('month', Order_Date)::DATE AS order_month, Category, count(*) AS line_count,
    coalesce(sum(Total) FILTER (folded = 'complete'), 0)::DECIMAL(28, 2) AS complete_total,
    coalesce(sum(Total) FILTER (folded = 'shipped'), 0)::DECIMAL(28, 2) AS shipped_total,
    coalesce(sum(Total) FILTER (folded = 'canceled'), 0)::DECIMAL(28, 2) AS canceled_total,
    coalesce(sum(Total) FILTER (folded = 'refunded'), 0)::DECIMAL(28, 2) AS refunded_total,
    coalesce(
        sum(Total) FILTER (folded NOT IN ('complete', 'shipped', 'canceled', 'refunded')), 0
    )::DECIMAL(28, 2) AS other_total,
    count(*) FILTER (folded IN ('canceled', 'refunded')) / count(*) AS lost_share
FROM (SELECT *, coalesce(lower(trim(Status, ' ')), '') AS folded FROM (${plans/source_sales_load}))
GROUP BY ALL
