-- uses: delivery_time_split
SELECT count(*) AS n, avg(x) AS mean_days, median(x) AS median_days, stddev_samp(x) AS std_days,
    min(x) AS min_days, max(x) AS max_days, quantile_cont(x, 0.01) AS q01, quantile_cont(x, 0.99) AS q99,
    CASE WHEN n < 3 THEN NULL WHEN min_days = max_days THEN 0 ELSE skewness(x) END AS skew,
    count(*) FILTER (x > 60) AS n_over_60, 100 * n_over_60 / nullif(n, 0) AS pct_over_60,
    coalesce(skew > 1.5, false) OR n_over_60 > n / 100 AS recommend_log
FROM (SELECT delivery_duration_days AS x FROM delivery_time_split)
