-- uses: delivery_pools
WITH whole_pool AS (
    SELECT reader AS split, avg(hundredths) / 100 AS mean, avg((hundredths > 3000)::INT) AS slow
    FROM delivery_pools
    GROUP BY reader
)
SELECT own.order_id, split, count(hundredths) AS seller_hist_volume,
    coalesce(avg(hundredths) / 100, min(mean)) AS seller_hist_avg_delivery_days,
    coalesce(avg((hundredths > 3000)::INT), min(slow)) AS seller_hist_late_rate
FROM delivery_order_table AS own
LEFT JOIN whole_pool USING (split)
LEFT JOIN delivery_pools AS past ON reader = split
    AND past.primary_seller_id = own.primary_seller_id AND past.purchase_ts < own.purchase_ts
GROUP BY own.order_id, split
