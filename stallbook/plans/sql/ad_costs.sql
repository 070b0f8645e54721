SELECT tenant, 1 AS channel_id, * EXCLUDE (tenant) FROM refresh_ml_ad_costs
UNION ALL
SELECT tenant, 2, * EXCLUDE (tenant) FROM refresh_shopee_ad_costs
