-- uses: delivery_order_table
WITH numbers AS (
    SELECT order_id, split, generate_subscripts(listed, 1) AS place, coalesce(unnest(listed), 0) AS x
    FROM (
        SELECT order_id, split, [
            intra_state, total_freight_value, freight_ratio, average_weight_per_item, avg_item_price, total_weight_g,
            total_order_value, total_volume_cm3, bulky_flag, item_count, inter_state_x_bulky_flag
        ] AS listed
        FROM delivery_order_table
    )
), levels AS (
    SELECT order_id, split, generate_subscripts(listed, 1) AS place, coalesce(unnest(listed), '__missing__') AS level
    FROM (
        SELECT order_id, split, [
            primary_category, payment_type_primary, seller_state, customer_state, customer_region, seller_region,
            region_to_region, distance_km_bucket
        ] AS listed
        FROM delivery_order_table
    )
), scales AS (
    SELECT place, avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM numbers WHERE split = 'train' GROUP BY place
), slots AS (
    SELECT place, level, (10 + row_number() OVER (ORDER BY place, level))::INT AS slot
    FROM levels WHERE split = 'train' GROUP BY place, level
), scaled AS (
    SELECT order_id, list((x - centre) / spread ORDER BY place) AS scaled
    FROM numbers JOIN scales USING (place) GROUP BY order_id
), hot AS (
    SELECT order_id, list(slot ORDER BY slot) AS hot_indexes
    FROM levels JOIN slots USING (place, level) GROUP BY order_id
)
SELECT order_id, split, scaled, coalesce(hot_indexes, []) AS hot_indexes,
    (SELECT 11 + count(*) FROM slots)::INT AS n_slots, ln(1 + greatest(delivery_duration_days, 0)) AS log_target
FROM delivery_order_table JOIN scaled USING (order_id) LEFT JOIN hot USING (order_id)
