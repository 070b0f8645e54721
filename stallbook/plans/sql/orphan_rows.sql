WITH children (tenant, link, parent) AS (
    SELECT tenant, 'order_customer', customer_id::VARCHAR FROM upsert_orders
    UNION ALL SELECT tenant, 'item_order', order_id FROM replace_order_items
    UNION ALL SELECT tenant, 'item_listing', listing_id FROM replace_order_items
    UNION ALL SELECT tenant, 'listing_product', {product_sku(sku)} FROM upsert_listings
    UNION ALL SELECT tenant, 'shipment_order', run_id || ' ' || shipment_id FROM scan_ml_shipments
    UNION ALL SELECT tenant, 'escrow_order', run_id || ' ' || order_id FROM scan_shopee_escrow
), parents (tenant, link, parent) AS (
    SELECT tenant, 'order_customer', customer_id::VARCHAR FROM upsert_customers
    UNION SELECT tenant, 'item_order', order_id FROM upsert_orders
    UNION SELECT tenant, 'item_listing', listing_id FROM upsert_listings
    UNION SELECT tenant, 'listing_product', product_id FROM stored_products
    UNION SELECT tenant, 'shipment_order', run_id || ' ' || shipment_id FROM ml_shipping_costs
    UNION SELECT tenant, 'escrow_order', run_id || ' ' || order_id FROM shopee_order_headers
)
SELECT tenant, link, count(*) AS children, count(*) - count(parents.parent) AS orphans
FROM children
LEFT JOIN parents USING (tenant, link, parent)
WHERE children.parent IS NOT NULL
GROUP BY ALL
