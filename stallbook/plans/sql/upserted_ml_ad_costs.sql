-- ML's ad cost rows while account totals still stand beside campaign rows.
WITH by_campaign AS (
    SELECT * FROM ml_ad_metrics JOIN ad_campaigns USING (tenant, run_id, campaign_id)
    WHERE level = 'campaign' AND channel_id = 1
), offered AS (
    SELECT * FROM by_campaign
    UNION ALL BY NAME
    SELECT * REPLACE ('CONSOLIDADO' AS campaign_id), 'Custos Gerais da Conta' AS campaign_name
    FROM ml_ad_metrics ANTI JOIN by_campaign USING (tenant, run_id, request_day)
    WHERE level = 'account'
)
SELECT DISTINCT ON (tenant, metric_date, campaign_id)
    tenant, metric_date, campaign_id, campaign_name, impressions, clicks,
    {money(cost)} AS cost, {money(revenue)} AS revenue,
    run_id, request_day, campaign_id = 'CONSOLIDADO' AS is_account
FROM offered
JOIN ml_advertisers USING (tenant, run_id)
WHERE advertiser_id IS NOT NULL AND metric_date IS NOT NULL
ORDER BY run_id DESC, fetch_seq DESC, position DESC
