SELECT tenant, unnest([1, 2]) AS channel_id, unnest(['Mercado Livre', 'Shopee']) AS channel_name
FROM (SELECT DISTINCT tenant FROM run_starts)
