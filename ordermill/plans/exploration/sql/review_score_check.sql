SELECT review_score, count(*) AS n, review_score BETWEEN 1 AND 5 AS valid
FROM order_reviews
WHERE review_score IS NOT NULL
GROUP BY review_score
