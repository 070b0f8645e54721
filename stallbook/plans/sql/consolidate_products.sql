WITH last_seen AS (
    SELECT DISTINCT ON (tenant, run_id, channel_id, listing_id) *, {product_sku(sku)} AS product_id
    FROM flatten_order_lines
    ORDER BY fetch_seq DESC, position DESC, line_no DESC
)
SELECT tenant, run_id, product_id, max(title) AS description, count(*) AS listings,
    count(DISTINCT channel_id) AS channels
FROM last_seen
WHERE product_id IS NOT NULL
GROUP BY ALL
