WITH slots AS (
    SELECT tenant, unnest([0, 1, 2]) AS slot
    FROM (SELECT tenant FROM run_starts UNION SELECT tenant FROM upsert_orders)
)
SELECT slots.tenant, slot AS channel_id, count(order_id) AS order_rows, max(created_at) AS last_created_at,
    strftime(max(created_at), '%Y-%m-%dT%H:%M:%S.000-00:00') AS cursor_text
FROM slots
LEFT JOIN upsert_orders AS stored ON stored.tenant = slots.tenant AND slot IN (0, stored.channel_id)
GROUP BY slots.tenant, slot
