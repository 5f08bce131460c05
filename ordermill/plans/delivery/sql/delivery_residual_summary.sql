-- uses: promised_days
SELECT split, count(*) AS n, avg(residual) AS mean_residual, stddev_pop(residual) AS std_residual,
    median(residual) AS median_residual, 100 * avg((residual < 0)::INT) AS pct_overpredicted,
    100 * avg((residual > 0)::INT) AS pct_underpredicted,
    CASE WHEN NOT isnan(corr(abs(residual), actual)) THEN corr(abs(residual), actual) END AS abs_residual_corr
FROM promised_days
GROUP BY split
