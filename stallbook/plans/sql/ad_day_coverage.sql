SELECT tenant, day, count(*) AS runs_asking, count(answered) AS runs_answered,
    max(answered) AS last_answered_run
FROM requested_days
NATURAL LEFT JOIN (SELECT DISTINCT tenant, run_id, request_day AS day, run_id AS answered FROM ml_ad_metrics)
GROUP BY ALL
