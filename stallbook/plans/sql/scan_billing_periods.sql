SELECT DISTINCT tenant, run_id, {filled_text(entry -> '$.period.key')} AS key
FROM current_responses, unnest({elements(coalesce(doc -> 'results', doc))}) AS element (entry)
WHERE endpoint = 'periods' AND key IS NOT NULL
