-- uses: review_order_table
SELECT primary_seller_id, count(*) AS train_orders,
    row_number() OVER (ORDER BY count(*) DESC, primary_seller_id) - 1 AS seller_code
FROM review_order_table
WHERE split = 'train' AND primary_seller_id IS NOT NULL
GROUP BY primary_seller_id
