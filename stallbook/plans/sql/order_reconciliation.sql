SELECT tenant, order_id, issue, channel_id, status, goods_amount, items_amount, fee_amount
FROM live_orders JOIN order_totals USING (tenant, order_id), unnest([
    IF(item_rows = 0, 'no_items', NULL),
    IF(item_rows > 0 AND items_amount <> goods_amount, 'items_differ', NULL),
    IF(fee_rows = 0, 'no_fees', NULL),
    IF(fee_amount > goods_amount, 'fees_exceed_goods', NULL)
]) AS issues (issue)
WHERE issue IS NOT NULL
