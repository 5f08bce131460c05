-- uses: delivery_order_table
SELECT unnest(if(split = 'train', ['train', 'val', 'test'], ['test'])) AS reader,
    order_id, purchase_ts, primary_seller_id, round(100 * delivery_duration_days) AS hundredths
FROM delivery_order_table
WHERE split <> 'test' AND primary_seller_id IS NOT NULL
