-- uses: eda_order_table
SELECT flag AS late_delivery_flag, count(order_id) AS n_orders, count(review_score) AS n_reviewed,
    avg(review_score) AS mean_score
FROM (VALUES (0), (1)) AS flags (flag)
LEFT JOIN eda_order_table ON late_delivery_flag = flag AND order_status = 'delivered'
GROUP BY flag
