SELECT *, 1 AS channel_id FROM ml_order_headers
UNION ALL
SELECT *, 2 FROM shopee_order_headers
