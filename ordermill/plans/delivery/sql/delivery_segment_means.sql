-- uses: delivery_order_table
WITH measured AS (
    SELECT *, coalesce(distance_km, 0) AS km, coalesce(total_order_value, 0) AS money,
        (SELECT quantile_cont(coalesce(total_order_value, 0), [0, 0.25, 0.5, 0.75, 1]) FROM delivery_order_table) AS cut
    FROM delivery_order_table
), labelled AS (
    SELECT delivery_duration_days, primary_category, seller_region, payment_type_primary,
        CASE WHEN km <= 500 THEN 'd_500' WHEN km <= 1000 THEN 'd_1k' WHEN km <= 2000 THEN 'd_2k' ELSE 'd_far' END
            AS distance_bucket,
        CASE WHEN list_unique(cut) < 5 THEN 'v_mid1' WHEN money <= cut[2] THEN 'v_low'
            WHEN money <= cut[3] THEN 'v_mid1' WHEN money <= cut[4] THEN 'v_mid2' ELSE 'v_high' END AS value_bucket
    FROM measured
)
SELECT dimension, segment, count(*) AS n, avg(delivery_duration_days) AS mean_days
FROM (UNPIVOT labelled ON COLUMNS(* EXCLUDE (delivery_duration_days)) INTO NAME dimension VALUE segment)
GROUP BY dimension, segment
