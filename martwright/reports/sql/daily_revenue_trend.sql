WITH days AS (
    SELECT region, order_date, coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue
    FROM stored_fact JOIN stored_orders USING (purchase_id) JOIN stored_region USING (region_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT d.region AS Region, d.order_date AS Order_Date, d.revenue,
    (sum(e.revenue) FILTER (d.order_date - e.order_date < 7))::DECIMAL(28, 2) AS revenue_7_days,
    (sum(e.revenue) FILTER (d.order_date - e.order_date < 28))::DECIMAL(28, 2) AS revenue_28_days,
    (sum(e.revenue) FILTER (year(d.order_date) = year(e.order_date)))::DECIMAL(28, 2)
        AS revenue_year_to_date
FROM days d JOIN days e ON d.region IS NOT DISTINCT FROM e.region AND e.order_date <= d.order_date
GROUP BY ALL
