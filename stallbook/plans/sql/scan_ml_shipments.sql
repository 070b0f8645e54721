SELECT tenant, run_id, shipment_id, CASE
    WHEN {amount(doc -> '$.shipping_option.list_cost')} > 0
    THEN {amount(doc -> '$.shipping_option.list_cost')}
    ELSE coalesce({amount(doc -> 'base_cost')}, 0)
END AS shipping_cost
FROM current_responses
WHERE feed = 'ml_shipments'
