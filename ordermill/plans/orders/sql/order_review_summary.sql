SELECT order_id, count(*) OVER own AS review_count,
    round(10 * sum(review_score) OVER own / count(review_score) OVER own) / 10 AS mean_score,
    review_id AS latest_review_id, review_score AS latest_score,
    try_strptime(regexp_extract(review_creation_date, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')
        AS latest_created_ts
FROM order_reviews
WINDOW own AS (PARTITION BY order_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY latest_created_ts DESC NULLS LAST, review_id DESC, review_score DESC NULLS LAST
) = 1
