WITH customers AS (
    SELECT tenant, customer_id,
        (max(max(created_at)) OVER (PARTITION BY tenant)::DATE - max(created_at)::DATE)::INTEGER
            AS recency_days,
        count(*) AS order_count, {money_sum(goods_amount)} AS spend,
        count(*) OVER (PARTITION BY tenant) AS n
    FROM live_orders
    WHERE customer_id <> 0
    GROUP BY tenant, customer_id
)
SELECT * EXCLUDE (n),
    (1 + 5 * (rank() OVER (store ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (store ORDER BY order_count) - 1) // n)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (store ORDER BY spend) - 1) // n)::INTEGER AS spend_score
FROM customers
WINDOW store AS (PARTITION BY tenant)
