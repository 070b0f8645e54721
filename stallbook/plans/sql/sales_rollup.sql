WITH spread AS (
    SELECT *, coalesce(status, '') NOT IN ('cancelled', 'CANCELLED') AS live
    FROM upsert_orders,
        unnest([0, channel_id]) AS channels (slot),
        unnest([strftime(created_at, '%Y-%m-%d'), strftime(created_at, '%Y-%m'), 'all']) AS periods (period)
)
SELECT tenant, slot AS channel_id, period, count(*) AS order_count, count(*) FILTER (NOT live) AS cancelled,
    {money_sum(IF(live, goods_amount, 0))} AS goods_amount,
    {money_sum(IF(live, paid_amount, 0))} AS paid_amount,
    count(DISTINCT customer_id) FILTER (live AND customer_id <> 0) AS buyers,
    sum(goods_amount) FILTER (live)::DOUBLE / count(*) FILTER (live) AS average_order
FROM spread
GROUP BY tenant, slot, period
