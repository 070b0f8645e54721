WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY tenant, channel_id, order_id ORDER BY run_id)
        - row_number() OVER (PARTITION BY tenant, channel_id, order_id, status ORDER BY run_id) AS stretch
    FROM order_headers
), stretches AS (
    SELECT tenant, channel_id, order_id, status, stretch, count(*) AS runs_seen, min(run_id) AS run_id
    FROM numbered
    GROUP BY ALL
)
SELECT tenant, channel_id, order_id, row_number() OVER history::INTEGER AS version, status, runs_seen,
    started AS valid_from, lead(started) OVER history AS valid_to,
    lead(run_id) OVER history IS NULL AS is_current
FROM stretches
LEFT JOIN run_starts USING (tenant, run_id)
WINDOW history AS (PARTITION BY tenant, channel_id, order_id ORDER BY run_id)
