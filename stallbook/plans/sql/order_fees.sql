SELECT *, 1 AS channel_id FROM ml_fee_ledger
UNION ALL
SELECT *, 2 FROM shopee_fee_ledger
