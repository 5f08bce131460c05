-- uses: eda_order_table
SELECT count(*) AS n_delivered, count(review_score) AS n_reviewed,
    100 * n_reviewed / greatest(n_delivered, 1) AS review_coverage_pct,
    count(delivery_delay_days) AS n_with_delay, avg(delivery_delay_days) AS mean_delay_days,
    median(delivery_delay_days) AS median_delay_days, stddev_samp(delivery_delay_days) AS std_delay_days,
    100 * avg((delivery_delay_days > 0)::INT) AS late_rate_pct
FROM eda_order_table
WHERE order_status = 'delivered'
