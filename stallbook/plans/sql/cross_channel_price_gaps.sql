WITH prices AS (
    SELECT tenant, product_id, month, channel_id, sum(quantity)::BIGINT AS units,
        sum(revenue)::DOUBLE / sum(quantity) AS price
    FROM product_sales
    WHERE quantity > 0 AND revenue > 0
    GROUP BY ALL
)
SELECT tenant, product_id, month, ml.units AS ml_units, shopee.units AS shopee_units,
    ml.price AS ml_price, shopee.price AS shopee_price, shopee.price / ml.price AS price_ratio
FROM prices AS ml
JOIN prices AS shopee USING (tenant, product_id, month)
WHERE ml.channel_id = 1 AND shopee.channel_id = 2
