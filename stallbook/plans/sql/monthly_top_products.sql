WITH monthly AS (
    SELECT tenant, month, product_id, sum(quantity)::BIGINT AS units, {money_sum(revenue)} AS revenue
    FROM product_sales
    GROUP BY ALL
), month_before AS (
    SELECT tenant, (month + INTERVAL 1 MONTH)::DATE AS month, product_id, units AS earlier FROM monthly
), descriptions AS (
    SELECT tenant, product_id, arg_max(description, run_id) AS description
    FROM consolidate_products
    GROUP BY ALL
)
SELECT tenant, month, row_number() OVER best_first::INTEGER AS place, product_id, description,
    units, revenue, coalesce(earlier, 0) AS previous_units
FROM monthly
JOIN descriptions USING (tenant, product_id)
LEFT JOIN month_before USING (tenant, month, product_id)
WINDOW best_first AS (PARTITION BY tenant, month ORDER BY units DESC, revenue DESC, product_id)
QUALIFY place <= 10
