-- uses: review_feature_rows
-- One row per order and one-hot column; place is the column's position.
SELECT order_id, split, source || '_' || coalesce(level, '__missing__') AS feature, list_position([
    'primary_category', 'seller_state', 'customer_state', 'payment_type_primary',
    'order_value_bucket', 'freight_ratio_bucket', 'delivery_delay_bucket'
], source) AS place
FROM review_feature_rows
UNPIVOT INCLUDE NULLS (level FOR source IN (COLUMNS('_(category|state|primary|bucket)$')))
