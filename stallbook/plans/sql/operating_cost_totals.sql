SELECT tenant, run_id, cost_type, count(DISTINCT period) AS periods, count(*) AS charges,
    count(*) FILTER (matched_by = 'label') AS by_label, {money_sum(amount)} AS amount
FROM classify_charges
WHERE cost_type IS NOT NULL
GROUP BY ALL
