-- uses: order_parties
WITH regions AS (
    -- The five regions of Brazil and the codes of their states.
    SELECT region, unnest(states) AS state
    FROM (VALUES
        ('N', ['AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO']),
        ('NE', ['AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE']),
        ('CO', ['DF', 'GO', 'MS', 'MT']),
        ('SE', ['ES', 'MG', 'RJ', 'SP']),
        ('S', ['PR', 'RS', 'SC'])
    ) AS listed (region, states)
)
SELECT order_id, customer_state, seller_state,
    coalesce(customer.region, 'other') AS customer_region, coalesce(seller.region, 'other') AS seller_region,
    coalesce(upper(customer_state) = upper(seller_state), false)::INT AS intra_state,
    seller_region || '_' || customer_region AS region_to_region
FROM order_parties
LEFT JOIN regions AS customer ON customer.state = upper(customer_state)
LEFT JOIN regions AS seller ON seller.state = upper(seller_state)
