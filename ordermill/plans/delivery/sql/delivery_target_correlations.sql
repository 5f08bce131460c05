-- uses: delivery_numbers
WITH correlations AS (
    SELECT feature, place, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), 0) AS target_corr
    FROM (SELECT feature, place, coalesce(x, 0) AS x, delivery_duration_days AS y FROM delivery_numbers)
    GROUP BY feature, place
)
SELECT feature, target_corr, (row_number() OVER (ORDER BY abs(target_corr) DESC, place))::INT AS corr_rank
FROM correlations
