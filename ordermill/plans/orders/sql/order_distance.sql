-- uses: order_parties, zip_centroids
WITH angles AS (
    SELECT order_id, sin(radians(a.lat - b.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ^ 2 AS haversine
    FROM order_parties
    LEFT JOIN zip_centroids AS a ON a.zip_code_prefix = customer_zip_code_prefix
    LEFT JOIN zip_centroids AS b ON b.zip_code_prefix = seller_zip_code_prefix
)
SELECT order_id, 2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine))) AS distance_km,
    CASE WHEN distance_km IS NULL THEN 'd_unknown' WHEN distance_km <= 500 THEN 'd_0_500'
        WHEN distance_km <= 1500 THEN 'd_500_1500' ELSE 'd_1500_plus' END AS distance_km_bucket
FROM angles
