-- uses: eda_order_table, order_regions
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY purchase_ts NULLS LAST, order_id) AS place, (count(*) OVER ())::DOUBLE AS n
    FROM eda_order_table JOIN order_regions USING (order_id)
    WHERE order_status = 'delivered' AND review_score BETWEEN 1 AND 5
)
SELECT order_id, purchase_ts,
    CASE WHEN place <= floor(n * 0.7) THEN 'train' WHEN place <= floor(n * 0.85) THEN 'val' ELSE 'test' END AS split,
    review_score, total_order_value, total_freight_value, freight_ratio, item_count, approval_delay_hours,
    delivery_delay_days, late_delivery_flag, primary_category, primary_seller_id, seller_state, customer_state,
    payment_type_primary
FROM numbered
