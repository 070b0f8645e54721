WITH batch AS (
    SELECT order_headers.*
    FROM order_headers
    SEMI JOIN (SELECT * FROM kept_payloads WHERE is_last) USING (tenant, run_id, channel_id, order_id)
    JOIN (SELECT tenant, max(started) AS as_of FROM run_starts GROUP BY tenant) USING (tenant)
    WHERE created_at BETWEEN as_of - INTERVAL 90 DAY AND as_of
)
SELECT tenant, order_id,
    coalesce(stored.channel_id, batch.channel_id) AS channel_id,
    coalesce(stored.customer_id, batch.customer_id) AS customer_id,
    coalesce(stored.created_at, batch.created_at) AS created_at,
    IF(batch.run_id IS NULL, stored.status, batch.status) AS status,
    coalesce(stored.goods_amount, batch.goods_amount) AS goods_amount,
    coalesce(batch.paid_amount, stored.paid_amount) AS paid_amount,
    coalesce(batch.origin, stored.origin) AS origin,
    CASE
        WHEN batch.run_id IS NULL THEN 'untouched'
        WHEN stored.last_run_id IS NULL THEN 'inserted'
        WHEN stored.status IS DISTINCT FROM batch.status OR stored.paid_amount <> batch.paid_amount
            THEN 'changed'
        ELSE 'same'
    END AS action
FROM load_orders_incremental AS stored
FULL JOIN batch USING (tenant, order_id)
