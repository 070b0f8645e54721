WITH typed AS (
    SELECT run_id, lower({strip(store_name)}) AS tenant, {utc(started_at)} AS started,
        coalesce(contains(period_choice, ','), false) AS has_comma,
        {strip(split_part(period_choice, ',', 1))} AS before_comma,
        {strip(substr(period_choice, instr(period_choice, ',') + 1))} AS after_comma,
        TRY_CAST(regexp_extract({strip(period_choice)}, '^[0-9]{1,4}$') AS INTEGER) AS days
    FROM extract_runs
), dated AS (
    SELECT *, {date(before_comma)} AS first_day, {date(after_comma)} AS final_day FROM typed
)
SELECT run_id, tenant, IF(days IS NULL, 'incremental', 'retroativo') AS mode,
    started - to_days(days) AS order_from, started AS order_to,
    started::DATE - coalesce(days, 30) AS day_from, started::DATE AS day_to
FROM dated WHERE NOT has_comma
UNION ALL
SELECT run_id, tenant, 'intervalo', first_day, final_day + INTERVAL 86399 SECOND, first_day, final_day
FROM dated WHERE has_comma AND first_day IS NOT NULL AND final_day IS NOT NULL
UNION ALL
SELECT run_id, tenant, 'invalid', NULL, NULL, NULL, NULL
FROM dated WHERE has_comma AND (first_day IS NULL OR final_day IS NULL)
