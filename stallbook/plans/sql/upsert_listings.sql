SELECT tenant, listing_id, first_value(channel_id) OVER seen AS channel_id, sku, title, listing_type
FROM flatten_order_lines
WINDOW seen AS (PARTITION BY tenant, listing_id ORDER BY run_id, channel_id, fetch_seq, position, line_no)
QUALIFY lead(run_id) OVER seen IS NULL
