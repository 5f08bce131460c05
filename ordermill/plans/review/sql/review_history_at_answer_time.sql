-- uses: complete_review_rows, order_review_summary, order_timeline
WITH reviews AS (
    SELECT order_id, review_id, review_score,
        try_strptime(regexp_extract(COLUMNS('.*(_date|_timestamp)'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
            '%Y-%m-%d %H:%M:%S') AS '\0'
    FROM order_reviews
), answers AS (
    SELECT order_id, min(review_answer_timestamp) AS answered_ts
    FROM reviews JOIN order_review_summary USING (order_id)
    WHERE review_id = latest_review_id AND review_score = latest_score
        AND review_creation_date IS NOT DISTINCT FROM latest_created_ts
    GROUP BY order_id
), pools AS (
    SELECT unnest(if(split = 'train', ['train', 'val', 'test'], ['test'])) AS reader, *
    FROM complete_review_rows JOIN answers USING (order_id)
    WHERE split <> 'test'
), asking AS (
    SELECT own.*, coalesce(delivered_ts, own.purchase_ts) AS as_of_ts,
        order_id IN (SELECT order_id FROM complete_review_rows) AS complete
    FROM review_order_table AS own JOIN order_timeline USING (order_id)
), known AS (
    SELECT own.order_id, own.split, as_of_ts, past.review_score AS score,
        complete AND past.primary_seller_id = own.primary_seller_id AS seller,
        complete AND past.primary_category = own.primary_category AS category
    FROM asking AS own
    LEFT JOIN pools AS past ON reader = own.split AND answered_ts < as_of_ts AND past.order_id <> own.order_id
)
SELECT order_id, split, as_of_ts, count(*) FILTER (seller) AS seller_orders,
    coalesce(avg(score) FILTER (seller), avg(score)) AS seller_hist_avg_review,
    coalesce(avg((score = 1)::INT) FILTER (seller), avg((score = 1)::INT)) AS seller_hist_1star_rate,
    coalesce(avg((score = 5)::INT) FILTER (seller), avg((score = 5)::INT)) AS seller_hist_5star_rate,
    count(*) FILTER (category) AS category_orders,
    coalesce(avg(score) FILTER (category), avg(score)) AS category_hist_avg_review,
    coalesce(avg((score <= 3)::INT) FILTER (category), avg((score <= 3)::INT)) AS category_hist_dissatisfaction_rate
FROM known
GROUP BY order_id, split, as_of_ts
