WITH RECURSIVE links AS (
    SELECT DISTINCT tenant, listing_id, {product_sku(sku)} AS code
    FROM flatten_order_lines
    WHERE code IS NOT NULL
), reachable AS (
    SELECT tenant, code AS sku, code FROM links
    UNION
    SELECT tenant, sku, onward.code
    FROM reachable JOIN links USING (tenant, code) JOIN links AS onward USING (tenant, listing_id)
)
SELECT tenant, sku, min(code) AS family_id, count(DISTINCT code) AS family_skus,
    count(DISTINCT listing_id) AS family_listings
FROM reachable
JOIN links USING (tenant, code)
GROUP BY ALL
