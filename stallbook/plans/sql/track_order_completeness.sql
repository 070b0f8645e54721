WITH finished AS (
    SELECT tenant, run_id, IF(feed = 'ml_order_pages', 1, 2) AS channel_id
    FROM inspected_responses
    WHERE feed IN ('ml_order_pages', 'shopee_order_pages')
    GROUP BY ALL
    HAVING bool_and(current_seq IS NOT NULL)
), spans AS (
    SELECT search.tenant, search.run_id, search.channel_id, least(order_to, started) AS span_to, coalesce(
        order_from,
        (SELECT max(created_at) FROM kept_payloads AS seen
         WHERE seen.tenant = search.tenant AND seen.channel_id = search.channel_id AND seen.run_id < search.run_id),
        IF(search.channel_id = 1, TIMESTAMP '-infinity', order_to - INTERVAL 15 DAY)
    ) AS span_from
    FROM finished AS search
    JOIN resolve_run_periods USING (tenant, run_id)
    JOIN run_starts USING (tenant, run_id)
    WHERE mode <> 'invalid'
), marked AS (
    SELECT *, span_from > INTERVAL 1 SECOND + max(span_to) OVER (
        PARTITION BY tenant, channel_id ORDER BY span_from ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS opens
    FROM spans
    WHERE span_from <= span_to
), numbered AS (
    SELECT *, 1 + count(*) FILTER (opens) OVER (PARTITION BY tenant, channel_id ORDER BY span_from) AS place
    FROM marked
)
SELECT tenant, channel_id, place::INTEGER AS stretch_no, nullif(min(span_from), TIMESTAMP '-infinity') AS covered_from,
    max(span_to) AS covered_to, count(*) AS searches,
    lead(min(span_from)) OVER oldest_first AS gap_to, first_value(max(span_to)) OVER oldest_first AS complete_until
FROM numbered
GROUP BY tenant, channel_id, place
WINDOW oldest_first AS (PARTITION BY tenant, channel_id ORDER BY place)
