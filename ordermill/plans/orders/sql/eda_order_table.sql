-- uses: order_table, order_review_summary
SELECT order_id, customer_id, order_status, purchase_ts, purchase_ym, item_count, total_items_price,
    total_freight_value, total_order_value, freight_ratio, payment_type_list, payment_type_primary,
    latest_score AS review_score, latest_review_id AS review_id, order_table.review_count,
    primary_category, primary_seller_id, delivery_delay_days, late_delivery_flag, approval_delay_hours
FROM order_table LEFT JOIN order_review_summary USING (order_id)
