WITH responses AS (
    SELECT *, CASE
        WHEN json_type(doc) = 'ARRAY' THEN {elements(doc)}
        WHEN json_exists(doc, '$.results') THEN {elements(doc -> 'results')}
        ELSE [doc]
    END AS records
    FROM current_responses
    WHERE endpoint IN ('ml_campaign_metrics', 'ml_account_metrics') AND date_to IS NOT NULL
), dated AS (
    SELECT *, coalesce({filled_text(r -> 'date')}, {filled_text(r -> 'day')}) AS written
    FROM responses, unnest(records) WITH ORDINALITY AS element (r, place)
)
SELECT fetch_seq, (place - 1)::INTEGER AS position, tenant, run_id, split_part(endpoint, '_', 2) AS level,
    campaign_id, date_to AS request_day, IF(written IS NULL, date_to, {date(written)}) AS metric_date,
    {whole(coalesce(r -> 'impressions', r -> 'prints', '0'))} AS impressions,
    {whole(coalesce(r -> 'clicks', '0'))} AS clicks,
    {amount(coalesce(r -> 'cost', r -> 'consumed_budget', '0'))} AS cost,
    {amount(coalesce(r -> 'amount_total', r -> 'amount', r -> 'gmv', '0'))} AS revenue
FROM dated
