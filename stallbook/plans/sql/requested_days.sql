SELECT tenant, run_id, day_to, day_from + unnest(range(day_to - day_from + 1))::INTEGER AS day
FROM resolve_run_periods
