-- uses: review_encoder_fit, seller_frequency_code
WITH numbers AS (
    SELECT order_id, list((x - centre) / spread ORDER BY feature_index) AS scaled
    FROM review_numbers JOIN review_encoder_fit USING (feature)
    GROUP BY order_id
), levels AS (
    SELECT order_id, list(feature_index ORDER BY feature_index) AS hot_indexes
    FROM review_levels JOIN review_encoder_fit USING (feature)
    GROUP BY order_id
), weights AS (
    SELECT split, review_score, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
    FROM review_order_table
    WHERE split = 'train'
    GROUP BY split, review_score
)
SELECT order_id, split, review_score, scaled, coalesce(hot_indexes, []) AS hot_indexes,
    coalesce(seller_code, (SELECT count(*) FROM seller_frequency_code)) AS seller_code, class_weight
FROM review_order_table
JOIN numbers USING (order_id)
LEFT JOIN levels USING (order_id)
LEFT JOIN seller_frequency_code USING (primary_seller_id)
LEFT JOIN weights USING (split, review_score)
