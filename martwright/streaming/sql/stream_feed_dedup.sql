SELECT DISTINCT change_id, make_timestamp(epoch_us(changed_at)) AS changed_at, batch_date,
    ${plans/mart_columns}
FROM sales_feed
