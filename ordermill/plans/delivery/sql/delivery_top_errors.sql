-- uses: promised_days
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY split ORDER BY abs(hundredths) DESC)
        + (count(*) OVER (PARTITION BY split, abs(hundredths)) - 1) / 2 AS error_rank
    FROM promised_days
)
SELECT order_id, split, error_rank, actual AS actual_days, predicted AS predicted_days, residual, intra_state,
    bulky_flag, primary_category, seller_region, order_value_bucket, total_order_value,
    avg(abs(residual)) OVER peers AS top_mean_abs_error, 100 * avg(intra_state) OVER peers AS top_intra_state_pct,
    100 * avg(bulky_flag) OVER peers AS top_bulky_pct
FROM ranked
WHERE error_rank <= 50
WINDOW peers AS (PARTITION BY split)
