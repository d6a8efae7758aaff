SELECT f.sales_id AS Sales_ID, f.user_id AS old_user_id, coalesce(survivor, f.user_id) AS User_Id,
    f.total AS Total,
    CASE
        WHEN survivor IS NULL THEN 'orphan' WHEN survivor = f.user_id THEN 'kept' ELSE 'repointed'
    END AS action
FROM stored_fact f
LEFT JOIN (
    SELECT user_id, min(user_id) OVER (PARTITION BY cust_id, user_name, gender) AS survivor
    FROM stored_customers
) USING (user_id)
