SELECT tenant, order_id, category, channel_id, fee_id, fee_date, amount
FROM order_fees
JOIN kept_payloads USING (tenant, run_id, channel_id, order_id)
WHERE is_last
