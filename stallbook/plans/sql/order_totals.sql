SELECT tenant, order_id,
    count(listing_id) AS item_rows, {money_sum(quantity * unit_price)} AS items_amount,
    count(category) AS fee_rows, {money_sum(amount)} AS fee_amount
FROM (
    SELECT tenant, order_id FROM upsert_orders
    UNION ALL BY NAME SELECT * FROM replace_order_items
    UNION ALL BY NAME SELECT * FROM replace_order_fees
)
GROUP BY ALL
