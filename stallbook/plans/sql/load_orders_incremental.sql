-- Steps through each store and channel's runs, carrying the cursor along.
WITH RECURSIVE turns AS (
    SELECT tenant, channel_id, run_id, max(created_at) AS newest,
        IF(channel_id = 2, started - INTERVAL 15 DAY, '-infinity'::TIMESTAMP) AS first_start,
        row_number() OVER (PARTITION BY tenant, channel_id ORDER BY run_id) AS turn
    FROM order_headers JOIN run_starts USING (tenant, run_id)
    GROUP BY tenant, channel_id, run_id, started
), cursors AS (
    SELECT tenant, channel_id, turn, NULL::TIMESTAMP AS reached FROM turns WHERE turn = 1
    UNION ALL
    SELECT tenant, channel_id, turn + 1, IF(newest >= coalesce(reached, first_start), newest, reached)
    FROM cursors JOIN turns USING (tenant, channel_id, turn)
), taken AS (
    SELECT order_headers.*, [run_id, channel_id] AS step
    FROM order_headers
    JOIN turns USING (tenant, channel_id, run_id)
    JOIN cursors USING (tenant, channel_id, turn)
    WHERE created_at >= coalesce(reached, first_start)
)
SELECT tenant, order_id,
    first(channel_id ORDER BY step) AS channel_id,
    first(customer_id ORDER BY step) AS customer_id,
    first(created_at ORDER BY step) AS created_at,
    last(status ORDER BY step) AS status,
    first(goods_amount ORDER BY step) AS goods_amount,
    last(paid_amount ORDER BY step) AS paid_amount,
    last(origin ORDER BY step) AS origin,
    max(run_id) AS last_run_id
FROM taken
GROUP BY tenant, order_id
