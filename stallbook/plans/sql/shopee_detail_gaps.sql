SELECT listed.*,
    IF(bool_or(seen.run_id = listed.run_id), 'bad_time', 'no_detail') AS reason,
    min(seen.run_id) FILTER (outcome = 'kept' AND seen.run_id > listed.run_id) AS recovered_run_id,
    count(*) FILTER (outcome = 'kept' AND seen.run_id < listed.run_id) > 0 AS loaded_before
FROM scan_shopee_order_ids AS listed
LEFT JOIN order_payloads AS seen
    ON seen.channel_id = 2 AND seen.tenant = listed.tenant AND seen.order_id = listed.order_id
GROUP BY ALL
HAVING count(*) FILTER (outcome = 'kept' AND seen.run_id = listed.run_id) = 0
