-- uses: order_timeline, order_item_summary, order_payment_summary, order_review_summary, order_parties
SELECT order_id, customer_id, order_status, purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_ts,
    coalesce(item_count, 0) AS item_count, total_items_price, coalesce(total_freight_value, 0) AS total_freight_value,
    coalesce(payment_total, total_items_price) AS total_order_value,
    CASE WHEN total_order_value > 0
        THEN round(10000 * round(100 * coalesce(total_freight_value, 0)) / round(100 * total_order_value)) / 10000
    END AS freight_ratio,
    payment_type_list, payment_type_primary, mean_score AS review_score, review_count,
    primary_category, primary_seller_id, customer_zip_code_prefix, seller_zip_code_prefix,
    delivery_delay_days, late_delivery_flag, approval_delay_hours, days_until_estimated_delivery,
    purchase_year, purchase_month, purchase_day_of_week, purchase_hour, purchase_ym
FROM market_orders
JOIN order_timeline USING (order_id)
JOIN order_parties USING (order_id)
LEFT JOIN order_item_summary USING (order_id)
LEFT JOIN order_payment_summary USING (order_id)
LEFT JOIN order_review_summary USING (order_id)
