SELECT * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n)::INTEGER AS monetary_score
FROM (SELECT *, count(*) OVER () AS n FROM (${reports/customer_activity}))
