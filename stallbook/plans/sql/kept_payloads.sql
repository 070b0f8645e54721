SELECT *,
    row_number() OVER (PARTITION BY tenant, order_id ORDER BY run_id DESC, channel_id DESC) = 1 AS is_last
FROM order_payloads
WHERE outcome = 'kept'
