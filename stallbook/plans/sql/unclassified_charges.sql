WITH latest AS (
    SELECT * FROM billing_charges QUALIFY run_id = max(run_id) OVER (PARTITION BY tenant, period)
)
SELECT tenant,
    upper({strip(coalesce(charge_type, ''))}) AS type_key,
    lower({strip(coalesce(label, ''))}) AS label_key,
    count(*) AS charges, count(DISTINCT period) AS periods, max(period) AS last_period,
    {money_sum(greatest(amount, 0))} AS debits, {money_sum(least(amount, 0))} AS credits
FROM latest
SEMI JOIN (SELECT * FROM classify_charges WHERE cost_type IS NULL) USING (fetch_seq, position)
GROUP BY ALL
