WITH reloads AS (
    SELECT tenant, channel_id, order_id, run_id AS later,
        lag(run_id) OVER (PARTITION BY tenant, channel_id, order_id ORDER BY run_id) AS earlier
    FROM kept_payloads
    QUALIFY earlier IS NOT NULL
), compared AS (
    SELECT tenant, channel_id, order_id, later, earlier, category,
        max(amount) FILTER (run_id = earlier) AS old_amount,
        max(amount) FILTER (run_id = later) AS new_amount
    FROM reloads JOIN order_fees USING (tenant, channel_id, order_id)
    GROUP BY ALL
)
SELECT tenant, channel_id, order_id, later AS run_id, category, earlier AS previous_run_id,
    IF(old_amount IS NULL, 'added', IF(new_amount IS NULL, 'removed', 'changed')) AS change,
    old_amount, new_amount, {money(coalesce(new_amount, 0) - coalesce(old_amount, 0))} AS delta
FROM compared
WHERE old_amount IS DISTINCT FROM new_amount
