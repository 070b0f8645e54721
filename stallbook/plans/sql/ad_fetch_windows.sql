WITH windows AS (
    SELECT tenant, run_id, min(day) AS date_from, max(day) AS date_to
    FROM requested_days
    GROUP BY tenant, run_id, (day_to - day) // 15
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY date_from)::INTEGER AS window_no,
    tenant, date_from AS window_from, date_to AS window_to,
    count(*) FILTER (endpoint = 'shopee_campaign_metrics') AS answered
FROM windows
LEFT JOIN current_responses USING (tenant, run_id, date_from, date_to)
GROUP BY tenant, run_id, date_from, date_to
