-- uses: delivery_time_split
SELECT split, count(*) AS n, avg(x) AS mean_days, stddev_samp(x) AS std_days,
    quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99,
    100 * avg((x > 30)::INT) AS pct_over_30
FROM (SELECT split, delivery_duration_days AS x FROM delivery_time_split)
GROUP BY split
