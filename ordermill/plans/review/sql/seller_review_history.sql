-- uses: review_order_table, review_pools
WITH whole_pool AS (
    SELECT reader AS split, avg(score) AS mean, avg((score = 1)::INT) AS ones, avg((score = 5)::INT) AS fives
    FROM review_pools
    GROUP BY reader
)
SELECT order_id, split, count(score) AS past_orders,
    coalesce(avg(score), min(mean)) AS seller_hist_avg_review,
    coalesce(avg((score = 1)::INT), min(ones)) AS seller_hist_1star_rate,
    coalesce(avg((score = 5)::INT), min(fives)) AS seller_hist_5star_rate
FROM review_order_table AS own
LEFT JOIN whole_pool USING (split)
LEFT JOIN review_pools AS past ON reader = split AND own.primary_category IS NOT NULL
    AND past.primary_seller_id = own.primary_seller_id AND past.purchase_ts < own.purchase_ts
GROUP BY order_id, split
