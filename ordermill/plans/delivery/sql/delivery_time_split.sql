-- uses: order_timeline
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY purchase_ts, order_id) AS place, (count(*) OVER ())::DOUBLE AS n
    FROM order_timeline
    WHERE delivery_duration_days IS NOT NULL
)
SELECT order_id, purchase_ts, delivery_duration_days,
    CASE WHEN place <= floor(n * 0.7) THEN 'train' WHEN place <= floor(n * 0.85) THEN 'val' ELSE 'test' END AS split
FROM numbered
