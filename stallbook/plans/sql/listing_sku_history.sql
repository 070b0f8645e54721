WITH per_run AS (
    SELECT tenant, listing_id, run_id,
        last({product_sku(sku)} ORDER BY channel_id, fetch_seq, position, line_no) AS sku
    FROM flatten_order_lines
    GROUP BY ALL
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY tenant, listing_id ORDER BY run_id)
        - row_number() OVER (PARTITION BY tenant, listing_id, sku ORDER BY run_id) AS stretch
    FROM per_run
    WHERE sku IS NOT NULL
)
SELECT tenant, listing_id, row_number() OVER history::INTEGER AS version, sku,
    lag(sku) OVER history AS previous_sku, min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM numbered
GROUP BY tenant, listing_id, sku, stretch
WINDOW history AS (PARTITION BY tenant, listing_id ORDER BY min(run_id))
