SELECT tenant, run_id, channel_id, order_id, listing_id,
    sum(quantity)::BIGINT AS quantity, {money(max(unit_price))} AS unit_price
FROM flatten_order_lines
GROUP BY ALL
