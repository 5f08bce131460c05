WITH lines AS (
    SELECT *, product_length_cm * product_height_cm * product_width_cm AS volume
    FROM order_items LEFT JOIN products USING (product_id)
), categories AS (
    SELECT order_id, product_category_name AS primary_category
    FROM lines
    WHERE product_category_name IS NOT NULL
    GROUP BY order_id, product_category_name
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, product_category_name) = 1
)
SELECT order_id, count(*) AS item_count,
    sum(coalesce(price, 0))::DOUBLE AS total_items_price,
    sum(coalesce(freight_value, 0))::DOUBLE AS total_freight_value,
    coalesce(sum(product_weight_g) FILTER (NOT isnan(product_weight_g)), 0) AS total_weight_g,
    coalesce(sum(volume) FILTER (NOT isnan(volume)), 0) AS total_volume_cm3,
    min(primary_category) AS primary_category,
    first(seller_id ORDER BY order_item_id, seller_id) FILTER (seller_id IS NOT NULL) AS primary_seller_id
FROM lines LEFT JOIN categories USING (order_id)
GROUP BY order_id
