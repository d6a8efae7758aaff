SELECT grouping(gender, age_band, category)::INTEGER AS summed_over, gender AS Gender, age_band,
    category AS Category, count(*) AS line_count, coalesce(sum(qty_ordered), 0)::BIGINT AS units,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, CASE WHEN age BETWEEN 0 AND 119 THEN age // 10 * 10 END AS age_band FROM stored_fact)
JOIN stored_customers USING (user_id)
JOIN stored_items USING (product_id)
GROUP BY CUBE (gender, age_band, category)
HAVING count(*) > 0
