-- uses: delivery_order_table, order_timeline
-- The promise as a forecast; hundredths is its residual in hundredths of a day.
SELECT own.*, own.delivery_duration_days AS actual,
    round(date_diff('second', own.purchase_ts, estimated_ts) / 864) / 100 AS predicted,
    round(100 * (actual - predicted))::BIGINT AS hundredths, hundredths / 100 AS residual,
    CASE WHEN total_order_value <= round(quantile_cont(total_order_value, 0.33) OVER peers, 8) THEN 'low'
        WHEN total_order_value <= round(quantile_cont(total_order_value, 0.66) OVER peers, 8) THEN 'mid'
        ELSE 'high' END AS order_value_bucket
FROM delivery_order_table AS own JOIN order_timeline USING (order_id)
WHERE estimated_ts IS NOT NULL
WINDOW peers AS (PARTITION BY split)
