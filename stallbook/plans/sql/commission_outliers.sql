WITH rated AS (
    SELECT tenant, order_id, live_orders.channel_id, goods_amount, amount AS commission,
        (amount * 100)::HUGEINT * 10000 AS scaled, (goods_amount * 100)::HUGEINT AS cents,
        (scaled // cents - IF(scaled % cents < 0, 1, 0))::BIGINT AS rate_bp
    FROM live_orders JOIN replace_order_fees USING (tenant, order_id)
    WHERE goods_amount > 0 AND category = 'COMISSAO'
)
SELECT * EXCLUDE (scaled, cents),
    quantile_disc(rate_bp, 0.5) OVER store AS median_bp, count(*) OVER store AS peers
FROM rated
WINDOW store AS (PARTITION BY tenant, channel_id)
QUALIFY peers >= 5 AND 2 * rate_bp > 3 * median_bp
