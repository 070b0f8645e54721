WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY tenant, product_id) AS holding,
        count(DISTINCT order_id) OVER (PARTITION BY tenant) AS baskets
    FROM (SELECT DISTINCT tenant, order_id, product_id FROM product_sales)
)
SELECT tenant, a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
    a.holding AS baskets_a, b.holding AS baskets_b, count(*) * a.baskets / (a.holding * b.holding) AS lift
FROM members AS a
JOIN members AS b USING (tenant, order_id)
WHERE a.product_id < b.product_id
GROUP BY tenant, product_a, product_b, baskets_a, baskets_b, a.baskets
HAVING count(*) >= 2
