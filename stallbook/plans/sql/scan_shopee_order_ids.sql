SELECT tenant, run_id, {filled_text(entry -> 'order_sn')} AS order_id, count(*) AS times_listed
FROM current_responses, unnest({elements(doc -> '$.response.order_list')}) AS element (entry)
WHERE feed = 'shopee_order_pages' AND endpoint = 'order_list' AND order_id IS NOT NULL
GROUP BY ALL
