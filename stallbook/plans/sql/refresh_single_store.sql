WITH stores AS (
    SELECT tenant, min(run_id) AS first_run, max(run_id) = max(max(run_id)) OVER () AS refreshed
    FROM run_starts
    GROUP BY tenant
), loaded AS (
    SELECT DISTINCT ON (tenant, order_id) tenant, run_id, channel_id, order_id, paid_amount
    FROM order_headers JOIN stores USING (tenant)
    WHERE refreshed OR run_id = first_run
    ORDER BY run_id DESC, channel_id DESC
), written AS (
    SELECT * FROM loaded
    UNION ALL BY NAME
    SELECT * FROM sighting_children SEMI JOIN loaded USING (tenant, run_id, channel_id, order_id)
)
SELECT tenant, refreshed, count(paid_amount) AS order_rows,
    count(*) FILTER (table_name = 'fact_order_item') AS item_rows,
    count(*) FILTER (table_name = 'fact_fee') AS fee_rows,
    {money_sum(paid_amount)} AS paid_amount
FROM stores
LEFT JOIN written USING (tenant)
GROUP BY ALL
