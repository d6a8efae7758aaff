WITH lines AS (
    SELECT *, date_trunc('month', min(Order_Date) OVER (PARTITION BY Cust_Id))::DATE AS cohort_month
    FROM (${plans/source_sales_load})
    WHERE Cust_Id IS NOT NULL AND Order_Date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT Cust_Id) AS cohort_size FROM lines GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, Order_Date)::INTEGER AS months_since,
    cohort_size, count(DISTINCT Cust_Id) AS active_customers,
    active_customers / cohort_size AS retention, coalesce(sum(Total), 0)::DECIMAL(28, 2) AS revenue
FROM lines JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
