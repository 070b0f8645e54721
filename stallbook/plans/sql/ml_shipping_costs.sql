SELECT tenant, run_id, order_id, shipment_id,
    shipping_cost IS NOT NULL AS found, coalesce(shipping_cost, 0) AS shipping_cost
FROM (SELECT *, {filled_text(raw -> '$.shipping.id')} AS shipment_id FROM kept_payloads)
LEFT JOIN scan_ml_shipments USING (tenant, run_id, shipment_id)
WHERE channel_id = 1
