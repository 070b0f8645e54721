WITH spans AS (
    SELECT tenant, run_id, {month(day_from)} AS since, {month(day_to)} AS until FROM resolve_run_periods
), chosen AS (
    SELECT tenant, run_id, {date(key)} AS period, 'official' AS source
    FROM spans JOIN scan_billing_periods USING (tenant, run_id)
    WHERE period BETWEEN since AND until
    UNION ALL
    SELECT tenant, run_id, unnest(generate_series(since, until, INTERVAL 1 MONTH))::DATE, 'generated'
    FROM spans ANTI JOIN scan_billing_periods USING (tenant, run_id)
)
SELECT run_id, period, tenant,
    row_number() OVER (PARTITION BY run_id ORDER BY period)::INTEGER AS period_no, source
FROM chosen
