WITH gap_days AS (
    SELECT tenant, channel_id, stretch_no,
        unnest(generate_series(covered_to::DATE, gap_to::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM track_order_completeness
), islands AS (
    SELECT *, day - (dense_rank() OVER (PARTITION BY tenant ORDER BY day))::INTEGER AS island FROM gap_days
)
SELECT tenant, min(day) AS day_from, max(day) AS day_to, count(DISTINCT (channel_id, stretch_no)) AS gaps,
    min(day) || ',' || max(day) AS period_choice
FROM islands
GROUP BY tenant, island
