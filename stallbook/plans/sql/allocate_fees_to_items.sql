WITH items AS (
    SELECT tenant, order_id, listing_id, {money(quantity * unit_price)} AS revenue,
        (fee_amount * 100)::HUGEINT AS fee_cents
    FROM replace_order_items JOIN order_totals USING (tenant, order_id)
), weighted AS (
    SELECT *, CASE
        WHEN max(revenue) OVER (PARTITION BY tenant, order_id) > 0 THEN greatest(revenue, 0) * 100 ELSE 1
    END::HUGEINT AS weight
    FROM items
), running AS (
    SELECT *, sum(weight) OVER (PARTITION BY tenant, order_id) AS whole,
        sum(weight) OVER (PARTITION BY tenant, order_id ORDER BY listing_id) AS reached,
        sign(fee_cents) * ((2 * abs(fee_cents) * reached + whole) // (2 * whole)) AS given
    FROM weighted
), shares AS (
    SELECT *, given - lag(given, 1, 0) OVER (PARTITION BY tenant, order_id ORDER BY listing_id) AS cents
    FROM running
)
SELECT tenant, order_id, listing_id, revenue, {money(cents::BIGINT * 0.01)} AS fee_share,
    {money(revenue - fee_share)} AS net_revenue
FROM shares
