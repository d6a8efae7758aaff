SELECT Order_Id, Item_Id, last(Status ORDER BY changed_at, change_id) AS Status,
    count(*) AS change_count, min(changed_at) AS first_changed_at,
    max(changed_at) AS last_changed_at,
    (epoch_us(min(changed_at) FILTER (Status <> 'pending')) - epoch_us(min(changed_at))) // 1000000
        AS seconds_to_settle
FROM (${streaming/stream_feed_dedup})
WHERE Order_Id IS NOT NULL AND Item_Id IS NOT NULL
GROUP BY Order_Id, Item_Id
