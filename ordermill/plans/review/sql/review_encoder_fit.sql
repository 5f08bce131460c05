-- uses: review_numbers, review_levels
WITH slots AS (
    SELECT place, feature, 'numeric' AS kind, avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM review_numbers
    WHERE split = 'train' AND feature <> 'total_freight_value' AND feature NOT LIKE '%times_value'
    GROUP BY place, feature
    UNION ALL
    SELECT DISTINCT place, feature, 'onehot', NULL, NULL FROM review_levels WHERE split = 'train'
    UNION ALL
    SELECT 1, 'primary_seller_id', 'ordinal', NULL, NULL
)
SELECT (row_number() OVER (ORDER BY kind, place, feature) - 1)::INT AS feature_index, feature, kind, centre, spread
FROM slots
