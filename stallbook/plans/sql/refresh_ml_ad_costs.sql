SELECT * EXCLUDE (run_id, request_day, is_account)
FROM upserted_ml_ad_costs
QUALIFY NOT is_account OR count(*) OVER (PARTITION BY tenant, metric_date) = 1
