SELECT date_trunc('hour', changed_at) AS hour_start, Region, Status, count(*) AS change_count,
    sum(Qty_Ordered)::BIGINT AS units, coalesce(sum(Total), 0)::DECIMAL(28, 2) AS revenue
FROM (${streaming/stream_feed_dedup})
WHERE Qty_Ordered <> 0
GROUP BY ALL
