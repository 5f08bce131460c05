-- uses: delivery_numbers
WITH pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.x AS x, b.x AS y
    FROM delivery_numbers AS a JOIN delivery_numbers AS b USING (order_id)
    WHERE a.place < b.place AND a.x IS NOT NULL AND b.x IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER by_x + count(*) OVER by_x AS rank_x, rank() OVER by_y + count(*) OVER by_y AS rank_y
    FROM pairs
    WINDOW by_x AS (PARTITION BY feature_a, feature_b ORDER BY x),
        by_y AS (PARTITION BY feature_a, feature_b ORDER BY y)
)
SELECT feature_a, feature_b, count(*) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN pearson IS NOT NULL THEN corr(rank_x, rank_y) END AS spearman,
    coalesce(greatest(abs(pearson), abs(spearman)) >= 0.8, false) AS is_high
FROM ranked
GROUP BY feature_a, feature_b
