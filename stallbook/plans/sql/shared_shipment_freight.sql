SELECT tenant, shipment_id, count(*) AS order_count, min(order_id) AS first_order_id,
    {money(max(shipping_cost))} AS shipment_cost, {money_sum(amount)} AS booked_freight,
    {money(booked_freight - shipment_cost)} AS excess
FROM (SELECT DISTINCT ON (tenant, order_id) * FROM ml_shipping_costs ORDER BY run_id DESC)
LEFT JOIN (SELECT * FROM ml_fee_ledger WHERE category = 'FRETE') USING (tenant, run_id, order_id)
WHERE shipment_id IS NOT NULL
GROUP BY tenant, shipment_id
HAVING count(*) > 1
