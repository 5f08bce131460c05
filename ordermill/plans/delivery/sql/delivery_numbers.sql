-- uses: delivery_pools
-- One row per order and numeric candidate, with seller history from train only; place is the candidate's position.
WITH train AS (
    SELECT * FROM delivery_pools WHERE reader = 'train'
), history AS (
    SELECT own.order_id, count(hundredths) AS volume,
        coalesce(sum(hundredths) / (100 * volume), (SELECT sum(hundredths) / (100 * count(*)) FROM train)) AS mean,
        coalesce(sum((hundredths > 3000)::INT) / volume, (SELECT sum((hundredths > 3000)::INT) / count(*) FROM train))
            AS slow
    FROM delivery_order_table AS own
    LEFT JOIN train ON train.primary_seller_id = own.primary_seller_id AND train.purchase_ts < own.purchase_ts
    GROUP BY own.order_id
)
SELECT order_id, delivery_duration_days, unnest(range(14)) AS place,
    unnest([
        'item_count', 'total_order_value', 'total_freight_value', 'freight_ratio', 'avg_item_price', 'total_weight_g',
        'total_volume_cm3', 'average_weight_per_item', 'bulky_flag', 'distance_km', 'intra_state',
        'seller_hist_avg_delivery_days', 'seller_hist_late_rate', 'seller_hist_volume'
    ]) AS feature,
    unnest([
        item_count, total_order_value, total_freight_value, freight_ratio, avg_item_price, total_weight_g,
        total_volume_cm3, average_weight_per_item, bulky_flag, distance_km, intra_state, mean, slow, volume
    ]) AS x
FROM delivery_order_table JOIN history USING (order_id)
