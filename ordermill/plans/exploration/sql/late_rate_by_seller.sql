-- uses: eda_order_table
SELECT primary_seller_id, count(*) AS n_orders, sum(late_delivery_flag)::BIGINT AS n_late,
    n_late / n_orders AS late_rate
FROM eda_order_table
WHERE order_status = 'delivered' AND primary_seller_id IS NOT NULL
GROUP BY primary_seller_id
ORDER BY n_orders DESC, primary_seller_id
LIMIT 25
