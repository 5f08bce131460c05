SELECT order_id, sum(coalesce(payment_value, 0))::DOUBLE AS payment_total,
    coalesce(string_agg(DISTINCT payment_type, '|' ORDER BY payment_type), '') AS payment_type_list,
    first(payment_type ORDER BY payment_sequential, payment_type) FILTER (payment_type IS NOT NULL)
        AS payment_type_primary
FROM order_payments
GROUP BY order_id
