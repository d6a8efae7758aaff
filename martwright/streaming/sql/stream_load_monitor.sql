WITH received AS (SELECT batch_date, count(*) AS received_rows FROM sales_feed GROUP BY ALL)
SELECT batch_date, received_rows, count(*) AS change_count,
    count(*) FILTER (batch_date - changed_at::DATE > 1) AS late_changes,
    max(batch_date - changed_at::DATE)::INTEGER AS max_delay_days,
    count(*) FILTER (coalesce(Qty_Ordered, 0) = 0) AS void_changes,
    count(*) FILTER (Qty_Ordered <> 0 AND NOT ${plans/has_all_keys}) AS null_key_changes,
    count(*) FILTER (Qty_Ordered <> 0 AND ${plans/has_all_keys}) AS loadable_changes
FROM (${streaming/stream_feed_dedup}) JOIN received USING (batch_date)
GROUP BY batch_date, received_rows
