WITH matched AS (
    SELECT *, upper({strip(charge_type)}) AS code,
        CASE
            WHEN code = 'STORAGE' THEN 'ARMAZENAMENTO_FULL'
            WHEN code = 'FULFILLMENT' THEN 'COLETA_FULL'
            WHEN code = 'RETURN' THEN 'DEVOLUCAO'
            WHEN code IN ('AFFILIATES', 'PADS_AFFILIATES', 'AFFILIATE_PROGRAM', 'PRODUCT_ADS_AFFILIATES')
                THEN 'CUSTO_AFILIADO'
        END AS by_type,
        CASE
            WHEN regexp_matches(lower(label), 'storage|armazenamento|almacenamiento')
                THEN 'ARMAZENAMENTO_FULL'
            WHEN regexp_matches(lower(label), 'fulfillment|inbound|coleta') THEN 'COLETA_FULL'
            WHEN regexp_matches(lower(label), 'return|devolução|devolucion|devolucao') THEN 'DEVOLUCAO'
            WHEN regexp_matches(lower(label), 'afiliado|affiliate|porcentagem de parceria')
                THEN 'CUSTO_AFILIADO'
        END AS by_label
    FROM billing_charges
)
SELECT fetch_seq, position, tenant, run_id, period, coalesce(by_type, by_label) AS cost_type,
    CASE WHEN by_type IS NOT NULL THEN 'type' WHEN by_label IS NOT NULL THEN 'label' END AS matched_by,
    coalesce(abs(amount), 0) AS amount
FROM matched
