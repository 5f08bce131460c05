-- uses: review_order_table
WITH exact AS (
    SELECT *, coalesce(total_order_value, 0)::DECIMAL(20, 2) AS money,
        coalesce(delivery_delay_days, 0)::DECIMAL(12, 2) AS delay,
        coalesce(approval_delay_hours, 0)::DECIMAL(12, 2) AS wait
    FROM review_order_table
)
SELECT order_id, late_delivery_flag * coalesce(freight_ratio, 0) AS late_freight_ratio,
    round(delay * money, 2)::DOUBLE AS delivery_delay_times_value,
    round(wait * money, 2)::DOUBLE AS approval_delay_times_value,
    coalesce(primary_category, '__missing__') || '_late' || late_delivery_flag AS category_late
FROM exact
