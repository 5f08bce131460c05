-- uses: eda_order_table
SELECT label, count(review_score) AS n,
    100 * n / greatest(1, (SELECT count(*) FROM eda_order_table WHERE review_score BETWEEN 1 AND 5)) AS pct
FROM (VALUES ('1', 1, 1), ('2', 2, 2), ('3', 3, 3), ('4', 4, 4), ('5', 5, 5), ('low', 1, 3), ('high', 4, 5))
    AS labels (label, lowest, highest)
LEFT JOIN eda_order_table ON review_score BETWEEN lowest AND highest
GROUP BY label
