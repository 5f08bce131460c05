-- uses: eda_order_table
WITH labels AS (
    UNPIVOT (SELECT order_status, payment_type_primary, primary_category FROM eda_order_table)
    ON COLUMNS(*) INTO NAME dimension VALUE label
)
SELECT dimension, label, count(*) AS n, 100 * n / sum(n) OVER (PARTITION BY dimension) AS pct
FROM labels
GROUP BY dimension, label
QUALIFY dimension <> 'primary_category' OR row_number() OVER (PARTITION BY dimension ORDER BY n DESC, label) <= 20
