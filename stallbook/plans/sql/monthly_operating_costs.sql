SELECT tenant, period AS metric_date, cost_type, {money_sum(amount)} AS amount, run_id
FROM classify_charges
WHERE cost_type IS NOT NULL
GROUP BY ALL
