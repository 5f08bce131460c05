-- uses: review_order_table, review_quantile_edges
WITH buckets AS (
    SELECT edge_set, edge_index, if(edge_index = 0, nextafter(edge, '-inf'::DOUBLE), edge) AS above,
        lead(edge) OVER (PARTITION BY edge_set ORDER BY edge) AS through
    FROM review_quantile_edges
)
SELECT order_id, split, 'val_q' || v.edge_index AS order_value_bucket,
    ['fr_low', 'fr_mid', 'fr_high'][f.edge_index + 1] AS freight_ratio_bucket,
    'dd_q' || d.edge_index AS delivery_delay_bucket
FROM review_order_table
LEFT JOIN buckets AS v ON v.edge_set = 'value_edges'
    AND total_order_value > v.above AND total_order_value <= v.through
LEFT JOIN buckets AS f ON f.edge_set = 'freight_ratio_edges'
    AND coalesce(freight_ratio, 0) > f.above AND coalesce(freight_ratio, 0) <= f.through
LEFT JOIN buckets AS d ON d.edge_set = 'delivery_delay_edges'
    AND coalesce(delivery_delay_days, 0) > d.above AND coalesce(delivery_delay_days, 0) <= d.through
