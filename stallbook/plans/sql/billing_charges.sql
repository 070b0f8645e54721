WITH responses AS (
    SELECT *, {date(period_key)} AS period, CASE endpoint
        WHEN 'summary' THEN (coalesce(doc -> 'bill_includes', doc) -> 'charges')
        WHEN 'details' THEN coalesce(doc -> 'charges', doc -> 'details', doc -> 'results', doc)
    END AS charges
    FROM current_responses
    WHERE feed = 'billing_responses'
)
SELECT fetch_seq, (place - 1)::INTEGER AS position, tenant, run_id, period, endpoint AS source,
    {text(charge -> 'type')} AS charge_type, {text(charge -> 'label')} AS label,
    {amount(charge -> 'amount')} AS amount
FROM responses SEMI JOIN select_billing_periods USING (tenant, run_id, period),
    unnest({elements(charges)}) WITH ORDINALITY AS element (charge, place)
QUALIFY (endpoint = 'summary') = bool_or(endpoint = 'summary') OVER (PARTITION BY tenant, run_id, period)
