-- The items and fees of every sighting, as entries for control totals.
SELECT tenant, run_id, channel_id, order_id, 'fact_order_item' AS table_name,
    NULL::DATE AS fee_date, quantity * unit_price AS worth
FROM consolidate_items
UNION ALL
SELECT tenant, run_id, channel_id, order_id, 'fact_fee', fee_date, amount
FROM order_fees
