SELECT DISTINCT ON (tenant, customer_id) tenant, customer_id, nickname, '' AS full_name
FROM order_headers
JOIN kept_payloads USING (tenant, run_id, channel_id, order_id)
ORDER BY run_id DESC, channel_id DESC, fetch_seq DESC, position DESC
