SELECT category AS Category, (ceil(discount_percent * 0.1) * 10)::INTEGER AS band_top,
    count(*) AS line_count, ${reports/sales_sums},
    discount::DOUBLE / nullif(gross_value, 0)::DOUBLE AS effective_rate
FROM stored_fact JOIN stored_items USING (product_id)
GROUP BY category, band_top
