-- uses: delivery_pools
WITH snapshots AS (
    SELECT reader, primary_seller_id AS seller, order_id AS snapshot_order_id, purchase_ts AS snapshot_ts,
        count(*) OVER ahead AS past_orders, avg(hundredths) OVER ahead / 100 AS avg_delivery_days
    FROM delivery_pools
    WINDOW ahead AS (
        PARTITION BY reader, primary_seller_id ORDER BY purchase_ts, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT order_id, split, snapshot_order_id, snapshot_ts, past_orders, avg_delivery_days
FROM delivery_order_table
LEFT JOIN snapshots ON reader = split AND seller = primary_seller_id AND snapshot_ts <= purchase_ts
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY snapshot_ts DESC, snapshot_order_id DESC) = 1
