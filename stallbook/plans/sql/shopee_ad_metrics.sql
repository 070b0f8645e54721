WITH dated AS (
    SELECT *, {filled_whole(r -> 'timestamp')} AS seconds, {text(r -> 'date')} AS written
    FROM current_responses,
        unnest({elements(doc -> '$.response.performance_list')}) WITH ORDINALITY AS element (r, place)
    WHERE endpoint = 'shopee_campaign_metrics'
)
SELECT fetch_seq, (place - 1)::INTEGER AS position, tenant, run_id, campaign_id,
    CASE
        WHEN seconds IS NOT NULL THEN {epoch(seconds)}::DATE
        WHEN json_exists(r, '$.date') THEN {date(written)}
        ELSE date_to
    END AS metric_date,
    {whole(coalesce(r -> 'impression', r -> 'views', '0'))} AS impressions,
    {whole(coalesce(r -> 'click', r -> 'clicks', '0'))} AS clicks,
    {amount(coalesce(r -> 'expense', r -> 'cost', '0'))} AS cost,
    {amount(coalesce(r -> 'gmv', r -> 'direct_gmv', '0'))} AS revenue
FROM dated
