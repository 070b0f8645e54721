SELECT tenant, run_id, channel_id, payloads, order_rows, repeats,
    payloads - order_rows - repeats AS rejected,
    coalesce(items, 0) AS item_rows, coalesce(listings, 0) AS listing_rows,
    coalesce(fees, 0) AS fee_rows, coalesce(customers, 0) AS customer_rows
FROM (
    SELECT tenant, run_id, channel_id, count(*) AS payloads,
        count(*) FILTER (outcome = 'kept') AS order_rows, count(*) FILTER (outcome = 'repeat') AS repeats
    FROM order_payloads GROUP BY ALL
) NATURAL LEFT JOIN (
    SELECT tenant, run_id, channel_id, count(*) AS items, count(DISTINCT listing_id) AS listings
    FROM consolidate_items GROUP BY ALL
) NATURAL LEFT JOIN (
    SELECT tenant, run_id, channel_id, count(*) AS fees FROM order_fees GROUP BY ALL
) NATURAL LEFT JOIN (
    SELECT tenant, run_id, channel_id, count(DISTINCT customer_id) AS customers
    FROM order_headers GROUP BY ALL
)
