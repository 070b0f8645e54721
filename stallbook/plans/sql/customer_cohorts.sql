WITH bought AS (
    SELECT *, {month(min(created_at) OVER (PARTITION BY tenant, customer_id))} AS cohort_month
    FROM live_orders
    WHERE customer_id <> 0
), sized AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY tenant, cohort_month) AS cohort_size FROM bought
)
SELECT tenant, cohort_month, datediff('month', cohort_month, created_at::DATE)::INTEGER AS months_since,
    cohort_size, count(DISTINCT customer_id) AS active_customers, count(*) AS order_count,
    {money_sum(goods_amount)} AS goods_amount, active_customers / cohort_size AS retention
FROM sized
GROUP BY tenant, cohort_month, months_since, cohort_size
