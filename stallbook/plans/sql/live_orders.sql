SELECT * FROM upsert_orders WHERE coalesce(status, '') NOT IN ('cancelled', 'CANCELLED')
