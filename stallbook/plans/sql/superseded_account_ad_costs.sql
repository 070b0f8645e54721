SELECT tenant, metric_date, account.run_id AS account_run_id, account.cost AS account_cost,
    count(*) AS campaigns, {money_sum(campaign.cost)} AS campaign_cost,
    {money(account.cost - campaign_cost)} AS difference
FROM upserted_ml_ad_costs AS account
JOIN upserted_ml_ad_costs AS campaign USING (tenant, metric_date)
WHERE account.is_account AND NOT campaign.is_account
GROUP BY tenant, metric_date, account.run_id, account.cost
