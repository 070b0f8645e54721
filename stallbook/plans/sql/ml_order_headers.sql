SELECT tenant, run_id, order_id,
    coalesce({whole(raw -> '$.buyer.id')}, 0) AS customer_id,
    left(coalesce({filled_text(raw -> '$.buyer.nickname')}, 'CLIENTE NÃO INFORMADO'), 100) AS nickname,
    created_at,
    IF(json_exists(raw, '$.status'), {text(raw -> 'status')}, '') AS status,
    round(coalesce({amount(raw -> 'total_amount')}, 0), 2)::DECIMAL(18,2) AS goods_amount,
    round(coalesce({amount(raw -> 'paid_amount')}, 0), 2)::DECIMAL(18,2) AS paid_amount,
    'MERCADO LIVRE' AS origin
FROM kept_payloads
WHERE channel_id = 1
