-- uses: review_feature_rows
-- One row per order and numeric candidate, nulls as 0; place is the candidate's position.
SELECT order_id, split, review_score, feature, coalesce(x, 0) AS x, list_position([
    'total_order_value', 'total_freight_value', 'freight_ratio', 'item_count', 'approval_delay_hours',
    'delivery_delay_days', 'late_delivery_flag', 'late_freight_ratio', 'delivery_delay_times_value',
    'approval_delay_times_value', 'seller_hist_avg_review', 'seller_hist_1star_rate', 'seller_hist_5star_rate',
    'category_hist_avg_review', 'category_hist_dissatisfaction_rate'
], feature) AS place
FROM review_feature_rows
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('_(value|ratio|count|hours|days|flag|review|rate)$')))
