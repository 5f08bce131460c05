-- uses: review_order_table
WITH cuts AS (
    SELECT list_concat([0, 1e10], quantile_cont(total_order_value, [0.25, 0.5, 0.75])) AS value_edges,
        list_concat([-0.01, 1.5]::DOUBLE[], quantile_cont(coalesce(freight_ratio, 0), [0.33, 0.66]))
            AS freight_ratio_edges,
        list_concat([-1e10, 1e10], coalesce(quantile_cont(delivery_delay_days, [0.25, 0.5, 0.75]), [0]))
            AS delivery_delay_edges
    FROM review_order_table
    WHERE split = 'train' AND total_order_value IS NOT NULL
), edges AS (
    -- Exact edges have at most six places; rounding removes the noise of interpolating in floating point.
    SELECT DISTINCT edge_set, round(unnest(listed), 8) AS edge
    FROM (UNPIVOT cuts ON COLUMNS(*) INTO NAME edge_set VALUE listed)
)
SELECT edge_set, (row_number() OVER (PARTITION BY edge_set ORDER BY edge) - 1)::INT AS edge_index, edge
FROM edges
