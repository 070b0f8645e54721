SELECT DISTINCT ON (tenant, metric_date, campaign_id) * EXCLUDE (run_id)
FROM shopee_ads_daily
ORDER BY run_id DESC
