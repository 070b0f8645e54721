WITH entries AS (
    SELECT tenant, run_id, fetch_seq, place, 1 AS channel_id, {filled_text(entry -> 'id')} AS id,
        coalesce({text(entry -> 'name')}, 'Campanha Sem Nome') AS name
    FROM current_responses,
        unnest({elements(coalesce(doc -> 'results', doc))}) WITH ORDINALITY AS element (entry, place)
    WHERE endpoint = 'ml_campaigns'
    UNION ALL
    SELECT tenant, run_id, fetch_seq, place, 2, {filled_text(entry -> 'campaign_id')},
        coalesce({text(entry -> 'campaign_name')}, 'Campanha_Sem_Nome')
    FROM current_responses,
        unnest({elements(doc -> '$.response.campaign_list')}) WITH ORDINALITY AS element (entry, place)
    WHERE endpoint = 'shopee_campaigns'
)
SELECT tenant, run_id, channel_id, id AS campaign_id, last(name ORDER BY fetch_seq, place) AS campaign_name
FROM entries
WHERE id IS NOT NULL
GROUP BY ALL
