SELECT channel_id, fetch_seq, position, tenant, run_id, order_id, created_at, outcome
FROM order_payloads
