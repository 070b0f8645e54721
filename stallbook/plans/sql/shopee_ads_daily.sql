SELECT tenant, run_id, metric_date, 'SHP_' || campaign_id AS campaign_id, campaign_name,
    sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
    {money(sum(cost))} AS cost, {money(sum(revenue))} AS revenue
FROM shopee_ad_metrics
JOIN ad_campaigns USING (tenant, run_id, campaign_id)
WHERE channel_id = 2 AND metric_date IS NOT NULL
GROUP BY ALL
