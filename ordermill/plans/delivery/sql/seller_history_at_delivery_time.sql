-- uses: delivery_pools, order_timeline
WITH asking AS (
    SELECT own.order_id, split, primary_seller_id, coalesce(approved_ts, own.purchase_ts) AS as_of_ts
    FROM delivery_order_table AS own JOIN order_timeline USING (order_id)
), known AS (
    SELECT own.order_id, split, as_of_ts, hundredths, past.primary_seller_id = own.primary_seller_id AS same
    FROM asking AS own
    LEFT JOIN (delivery_pools JOIN order_timeline USING (order_id, purchase_ts)) AS past
        ON reader = split AND delivered_ts < as_of_ts AND past.order_id <> own.order_id
)
SELECT order_id, split, as_of_ts, count(*) FILTER (same) AS seller_hist_volume,
    coalesce(avg(hundredths) FILTER (same), avg(hundredths)) / 100 AS seller_hist_avg_delivery_days,
    coalesce(avg((hundredths > 3000)::INT) FILTER (same), avg((hundredths > 3000)::INT)) AS seller_hist_late_rate
FROM known
GROUP BY order_id, split, as_of_ts
