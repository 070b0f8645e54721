-- The items of live orders that have a product.
SELECT tenant, order_id, live_orders.channel_id, {month(created_at)} AS month,
    {product_sku(sku)} AS product_id, quantity, quantity * unit_price AS revenue
FROM replace_order_items
JOIN live_orders USING (tenant, order_id)
JOIN upsert_listings USING (tenant, listing_id)
WHERE product_id IS NOT NULL
