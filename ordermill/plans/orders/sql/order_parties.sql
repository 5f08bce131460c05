-- uses: order_item_summary
SELECT order_id, customer_state, seller_state,
    repeat('0', 5 - length(customer_zip_code_prefix)) || customer_zip_code_prefix AS customer_zip_code_prefix,
    repeat('0', 5 - length(seller_zip_code_prefix)) || seller_zip_code_prefix AS seller_zip_code_prefix
FROM market_orders
LEFT JOIN market_customers USING (customer_id)
LEFT JOIN order_item_summary USING (order_id)
LEFT JOIN sellers ON seller_id = primary_seller_id
