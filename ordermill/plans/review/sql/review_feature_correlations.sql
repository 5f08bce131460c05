-- uses: review_numbers
SELECT a.feature AS feature_a, b.feature AS feature_b,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS pearson,
    coalesce(abs(pearson) >= 0.8, false) AS is_high
FROM review_numbers AS a JOIN review_numbers AS b USING (order_id, split)
WHERE split = 'train' AND a.place < b.place
GROUP BY a.feature, b.feature
