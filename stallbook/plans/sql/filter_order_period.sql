SELECT tenant, run_id, channel_id, order_id, created_at, mode
FROM kept_payloads
JOIN resolve_run_periods USING (tenant, run_id)
WHERE created_at <= order_to
    AND created_at >= coalesce(order_from, IF(channel_id = 2, order_to - INTERVAL 15 DAY, created_at))
