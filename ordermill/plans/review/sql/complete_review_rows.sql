-- uses: review_order_table
SELECT * FROM review_order_table
WHERE purchase_ts IS NOT NULL AND primary_seller_id IS NOT NULL AND primary_category IS NOT NULL
