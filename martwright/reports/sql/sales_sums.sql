-- Select list: the sums of a group of sales lines.
coalesce(sum(qty_ordered), 0)::BIGINT AS units,
coalesce(sum(value), 0)::DECIMAL(28, 2) AS gross_value,
coalesce(sum(discount_amount), 0)::DECIMAL(28, 2) AS discount,
coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue
