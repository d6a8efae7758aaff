SELECT * EXCLUDE (change_id)
FROM (${maintenance/winning_changes})
WHERE Qty_Ordered <> 0 AND ${plans/has_all_keys}
