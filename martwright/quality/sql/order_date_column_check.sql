SELECT count(*) AS mismatch_count, count(*) = 0 AS passed
FROM stored_orders a
JOIN stored_orders b USING (purchase_id)
JOIN stored_fact USING (purchase_id)
WHERE a.order_date <> b.order_date
