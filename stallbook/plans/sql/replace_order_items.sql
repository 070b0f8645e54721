SELECT tenant, order_id, listing_id, quantity, unit_price, run_id
FROM consolidate_items
JOIN kept_payloads USING (tenant, run_id, channel_id, order_id)
WHERE is_last
