-- uses: review_quantile_buckets, review_interaction_features, seller_review_history, category_review_history
SELECT * EXCLUDE (past_orders)
FROM review_order_table
JOIN review_quantile_buckets USING (order_id, split)
JOIN review_interaction_features USING (order_id)
JOIN seller_review_history USING (order_id, split)
JOIN category_review_history USING (order_id, split)
