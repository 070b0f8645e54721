SELECT DISTINCT ON (tenant, metric_date, cost_type) * FROM monthly_operating_costs ORDER BY run_id DESC
