-- uses: delivery_time_split
SELECT purchase_ym, count(*) AS n, avg(x) AS mean_days, stddev_samp(x) AS std_days,
    100 * avg((x > 30)::INT) AS pct_over_30, 100 * avg((x > train_p99)::INT) AS pct_over_train_p99, train_p99
FROM (
    SELECT strftime(purchase_ts, '%Y-%m') AS purchase_ym, delivery_duration_days AS x, (
        SELECT round(quantile_cont(delivery_duration_days, 0.99), 8) FROM delivery_time_split WHERE split = 'train'
    ) AS train_p99
    FROM delivery_time_split
)
GROUP BY purchase_ym, train_p99
