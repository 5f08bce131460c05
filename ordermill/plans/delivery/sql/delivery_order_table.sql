-- uses: delivery_time_split, order_table, order_regions, order_distance
WITH sizes AS (
    SELECT order_id, split, delivery_duration_days, coalesce(total_weight_g, 0) AS total_weight_g,
        coalesce(total_volume_cm3, 0) AS total_volume_cm3
    FROM delivery_time_split LEFT JOIN order_item_summary USING (order_id)
), flagged AS (
    SELECT *, coalesce(total_volume_cm3 >= (
        SELECT round(quantile_cont(total_volume_cm3, 0.9), 6) FROM sizes WHERE split = 'train'
    ), false)::INT AS bulky_flag
    FROM sizes
)
SELECT order_id, purchase_ts, delivery_duration_days, split, item_count, total_order_value, total_freight_value,
    freight_ratio, round(round(100 * total_order_value) / nullif(item_count, 0)) / 100 AS avg_item_price,
    total_weight_g, total_volume_cm3,
    round(100 * total_weight_g / nullif(item_count, 0)) / 100 AS average_weight_per_item,
    distance_km, bulky_flag, intra_state, (bulky_flag = 1 AND intra_state = 0)::INT AS inter_state_x_bulky_flag,
    primary_category, primary_seller_id, payment_type_primary, seller_state, customer_state,
    customer_region, seller_region, region_to_region, distance_km_bucket
FROM flagged JOIN order_table USING (order_id) JOIN order_regions USING (order_id) JOIN order_distance USING (order_id)
