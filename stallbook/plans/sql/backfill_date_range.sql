WITH loaded AS (
    SELECT tenant, order_id, run_id, channel_id, first_value(created_at::DATE) OVER seen AS day,
        first_value(goods_amount) OVER seen AS goods
    FROM order_headers
    WHERE created_at BETWEEN TIMESTAMP '2025-12-15' AND TIMESTAMP '2026-03-15 23:59:59'
    WINDOW seen AS (PARTITION BY tenant, order_id ORDER BY run_id, channel_id)
    QUALIFY lead(run_id) OVER seen IS NULL
), written AS (
    SELECT tenant, 'fact_order' AS table_name, day, goods AS worth FROM loaded
    UNION ALL
    SELECT tenant, table_name, coalesce(fee_date, day), worth
    FROM sighting_children JOIN loaded USING (tenant, run_id, channel_id, order_id)
    UNION ALL
    SELECT tenant, 'fact_ad_cost', metric_date, cost
    FROM ad_costs WHERE metric_date BETWEEN DATE '2025-12-15' AND DATE '2026-03-15'
    UNION ALL
    SELECT tenant, 'fact_operating_cost', metric_date, amount
    FROM refresh_operating_costs WHERE metric_date BETWEEN DATE '2025-12-01' AND DATE '2026-03-01'
)
SELECT tenant, table_name, day, count(*) AS row_count, {money_sum(worth)} AS total
FROM written
GROUP BY ALL
