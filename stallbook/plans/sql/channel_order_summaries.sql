-- Each order as a load of its channel alone leaves it.
WITH children AS (
    SELECT tenant, run_id, channel_id, order_id, count(listing_id) AS item_rows,
        sum(quantity)::BIGINT AS units, sum(amount) AS fees
    FROM (SELECT * FROM consolidate_items UNION ALL BY NAME SELECT * FROM order_fees)
    GROUP BY ALL
), buyers AS (
    SELECT tenant, channel_id, customer_id, last(nickname ORDER BY run_id, fetch_seq, position) AS nickname
    FROM order_headers JOIN kept_payloads USING (tenant, run_id, channel_id, order_id)
    GROUP BY ALL
), merged AS (
    SELECT tenant, channel_id, order_id,
        first(COLUMNS(['customer_id', 'created_at', 'goods_amount']) ORDER BY run_id),
        last(COLUMNS(['run_id', 'status', 'paid_amount']) ORDER BY run_id)
    FROM order_headers
    GROUP BY tenant, channel_id, order_id
)
SELECT channel_id, tenant, order_id, customer_id, nickname, created_at, status, goods_amount, paid_amount,
    coalesce(item_rows, 0) AS item_rows, coalesce(units, 0) AS units,
    {money(coalesce(fees, 0))} AS fee_amount
FROM merged
JOIN buyers USING (tenant, channel_id, customer_id)
LEFT JOIN children USING (tenant, run_id, channel_id, order_id)
