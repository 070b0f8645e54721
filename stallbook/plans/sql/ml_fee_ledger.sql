WITH details AS (
    SELECT tenant, run_id, order_id,
        coalesce({filled_text(fee -> 'type')}, 'OUTROS') AS kind,
        coalesce({amount(fee -> 'amount')}, 0) AS charged,
        kind IN ('shipping_fee', 'shipping_cost') AS is_freight
    FROM kept_payloads, unnest({elements(raw -> 'fee_details')}) AS element (fee)
    WHERE channel_id = 1
), candidates AS (
    SELECT tenant, run_id, order_id, upper(kind) AS category, sum(charged) AS exact, 1 AS precedence
    FROM details WHERE NOT is_freight GROUP BY ALL
    UNION ALL
    SELECT tenant, run_id, order_id, 'COMISSAO', coalesce(sum(sale_fee), 0), 0
    FROM order_lines WHERE channel_id = 1 GROUP BY ALL
    UNION ALL
    SELECT tenant, run_id, order_id, 'FRETE',
        greatest(max(shipping_cost), coalesce(sum(charged) FILTER (is_freight), 0)), 0
    FROM ml_shipping_costs LEFT JOIN details USING (tenant, run_id, order_id) GROUP BY ALL
)
SELECT tenant, run_id, order_id, category, 'ML-' || order_id || '-' || category AS fee_id,
    TRY_CAST(iso.local_day AS DATE) AS fee_date, {money(arg_max(exact, precedence))} AS amount
FROM candidates
JOIN kept_payloads USING (tenant, run_id, order_id)
WHERE channel_id = 1
GROUP BY ALL
HAVING arg_max(exact, precedence) <> 0
