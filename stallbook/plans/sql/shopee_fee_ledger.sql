SELECT tenant, run_id, order_id, category, 'SHP-' || order_id || '-' || category AS fee_id,
    created_at::DATE AS fee_date, {money(exact)} AS amount
FROM scan_shopee_escrow UNPIVOT (exact FOR category IN (
    commission_fee AS 'COMISSAO',
    seller_transaction_fee AS 'TAXA_TRANSACAO',
    service_fee AS 'TAXA_SERVICO',
    actual_shipping_fee AS 'FRETE',
    fbs_fee AS 'CUSTO_FULL',
    order_ams_commission_fee AS 'AFILIADOS'
))
JOIN kept_payloads USING (tenant, run_id, order_id)
WHERE channel_id = 2 AND exact <> 0
