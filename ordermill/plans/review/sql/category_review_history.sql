-- uses: review_order_table, review_pools
WITH whole_pool AS (
    SELECT reader AS split, avg(score) AS mean, avg((score <= 3)::INT) AS lows FROM review_pools GROUP BY reader
)
SELECT order_id, split, count(score) AS past_orders,
    coalesce(avg(score), min(mean)) AS category_hist_avg_review,
    coalesce(avg((score <= 3)::INT), min(lows)) AS category_hist_dissatisfaction_rate
FROM review_order_table AS own
LEFT JOIN whole_pool USING (split)
LEFT JOIN review_pools AS past ON reader = split AND own.primary_seller_id IS NOT NULL
    AND past.primary_category = own.primary_category AND past.purchase_ts < own.purchase_ts
GROUP BY order_id, split
