SELECT tenant, order_id, opening.channel_id, opening.customer_id, opening.created_at, closing.status,
    opening.goods_amount, closing.paid_amount, closing.origin
FROM (
    SELECT DISTINCT ON (tenant, order_id) * FROM order_headers ORDER BY run_id, channel_id
) AS opening JOIN (
    SELECT DISTINCT ON (tenant, order_id) * FROM order_headers ORDER BY run_id DESC, channel_id DESC
) AS closing USING (tenant, order_id)
