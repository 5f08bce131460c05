WITH texts AS (
    SELECT order_id, order_status, order_purchase_timestamp AS purchase_ts, order_approved_at AS approved_ts,
        order_delivered_carrier_date AS carrier_ts, order_delivered_customer_date AS delivered_ts,
        order_estimated_delivery_date AS estimated_ts
    FROM market_orders
), times AS (
    SELECT order_id, order_status,
        try_strptime(regexp_extract(COLUMNS('.*_ts'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') AS '\0'
    FROM texts
)
SELECT order_id, purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_ts,
    round(date_diff('second', estimated_ts, delivered_ts) / 864) / 100 AS delivery_delay_days,
    coalesce(delivery_delay_days > 0, false)::INT AS late_delivery_flag,
    round(date_diff('second', purchase_ts, approved_ts) / 36) / 100 AS approval_delay_hours,
    round(date_diff('second', approved_ts, estimated_ts) / 8640) / 10 AS days_until_estimated_delivery,
    CASE WHEN order_status = 'delivered' THEN round(date_diff('second', purchase_ts, delivered_ts) / 864) / 100 END
        AS delivery_duration_days,
    year(purchase_ts)::INT AS purchase_year,
    month(purchase_ts)::INT AS purchase_month,
    (isodow(purchase_ts) - 1)::INT AS purchase_day_of_week,
    hour(purchase_ts)::INT AS purchase_hour,
    strftime(purchase_ts, '%Y-%m') AS purchase_ym
FROM times
