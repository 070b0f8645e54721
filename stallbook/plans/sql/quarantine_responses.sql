SELECT feed, fetch_seq, tenant, run_id, http_status, reason, current_seq IS NOT NULL AS recovered
FROM inspected_responses
WHERE reason IS NOT NULL
