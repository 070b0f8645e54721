WITH goods AS (
    SELECT tenant, run_id, channel_id, order_id, sum(quantity * unit_price) AS goods
    FROM order_lines
    GROUP BY ALL
)
SELECT tenant, run_id, order_id,
    coalesce({whole(raw -> 'buyer_user_id')}, 0) AS customer_id,
    left(coalesce({filled_text(raw -> 'buyer_username')}, 'CLIENTE NÃO INFORMADO'), 100) AS nickname,
    created_at,
    IF(json_exists(raw, '$.order_status'), {text(raw -> 'order_status')}, '') AS status,
    {money(coalesce(goods.goods, 0))} AS goods_amount,
    round(coalesce(buyer_total, {amount(raw -> 'total_amount')}, 0), 2)::DECIMAL(18,2) AS paid_amount,
    'SHOPEE' AS origin
FROM kept_payloads
LEFT JOIN goods USING (tenant, run_id, channel_id, order_id)
LEFT JOIN scan_shopee_escrow USING (tenant, run_id, order_id)
WHERE channel_id = 2
