WITH ranges AS (
    SELECT run_id, tenant, order_to, coalesce(
        order_from,
        (SELECT max(created_at) FROM kept_payloads AS seen
         WHERE channel_id = 2 AND seen.tenant = run.tenant AND seen.run_id < run.run_id),
        order_to - INTERVAL 15 DAY
    ) AS since
    FROM resolve_run_periods AS run
    WHERE mode <> 'invalid'
)
SELECT run_id, place::INTEGER AS window_no, tenant, window_from,
    least(window_from + INTERVAL 15 DAY, order_to) AS window_to
FROM ranges,
    unnest(IF(since < order_to, range(since, order_to, INTERVAL 15 DAY), [since]))
    WITH ORDINALITY AS element (window_from, place)
