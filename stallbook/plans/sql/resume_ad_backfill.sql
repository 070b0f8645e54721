SELECT stored.*, ((request_day - first_day) // 30)::INTEGER AS batch_no
FROM refresh_ml_ad_costs AS stored
JOIN upserted_ml_ad_costs USING (tenant, metric_date, campaign_id)
JOIN (SELECT tenant, min(request_day) AS first_day FROM ml_ad_metrics GROUP BY tenant) USING (tenant)
