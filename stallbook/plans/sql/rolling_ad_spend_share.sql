WITH entries AS (
    SELECT tenant, created_at::DATE AS day, goods_amount FROM live_orders
    UNION ALL BY NAME
    SELECT tenant, metric_date AS day, cost FROM ad_costs
), calendar AS (
    SELECT tenant, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM entries
    GROUP BY tenant
), daily AS (
    SELECT tenant, day, {money_sum(goods_amount)} AS goods_amount, {money_sum(cost)} AS ad_cost
    FROM calendar LEFT JOIN entries USING (tenant, day)
    GROUP BY ALL
)
SELECT *,
    sum(ad_cost) OVER short::DOUBLE / nullif(sum(goods_amount) OVER short, 0)::DOUBLE AS share_7,
    sum(ad_cost) OVER long::DOUBLE / nullif(sum(goods_amount) OVER long, 0)::DOUBLE AS share_30
FROM daily
WINDOW short AS (PARTITION BY tenant ORDER BY day ROWS 6 PRECEDING),
    long AS (PARTITION BY tenant ORDER BY day ROWS 29 PRECEDING)
