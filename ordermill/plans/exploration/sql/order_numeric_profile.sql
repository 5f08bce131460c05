-- uses: order_table
WITH numbers AS (
    SELECT total_order_value, total_freight_value, freight_ratio, item_count::DOUBLE AS item_count, approval_delay_hours
    FROM order_table
    UNION ALL
    SELECT NULL, NULL, NULL, NULL, NULL
)
SELECT column_name, count(x) AS n, avg(x) AS mean_value, median(x) AS median_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, max(x) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
