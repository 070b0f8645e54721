WITH monthly AS (
    SELECT tenant, channel_id, campaign_id, {month(metric_date)} AS month,
        arg_max(campaign_name, metric_date) AS campaign_name, count(*) AS days,
        coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks,
        {money_sum(cost)} AS cost, {money_sum(revenue)} AS revenue
    FROM ad_costs
    GROUP BY ALL
)
SELECT *, clicks / nullif(impressions, 0) AS click_rate, cost::DOUBLE / nullif(clicks, 0) AS cost_per_click,
    revenue::DOUBLE / nullif(cost, 0)::DOUBLE AS return_on_spend
FROM monthly
