-- uses: promised_days
SELECT split, band, count(*) AS n, avg(abs(residual)) AS mae, sqrt(avg(residual ^ 2)) AS rmse,
    100 * avg(abs(actual - greatest(predicted, 1e-8)) / greatest(predicted, 1e-8)) AS mape_pred,
    100 * avg(abs(residual) / actual) FILTER (actual > 0) AS mape_true,
    CASE WHEN n = 1 THEN NULL WHEN min(actual) = max(actual) THEN (mae = 0)::DOUBLE
        ELSE 1 - sum(residual ^ 2) / (n * var_pop(actual)) END AS r2
FROM (SELECT *, unnest(['all', if(actual <= 30, 'up_to_30', 'over_30')]) AS band FROM promised_days)
GROUP BY split, band
HAVING band = 'all' OR n > 10
