WITH monthly AS (
    SELECT tenant, channel_id, {month(fee_date)} AS month, category,
        IF(channel_id = 1, 'Mercado Livre', 'Shopee') AS channel_name,
        count(*) AS fee_rows, {money_sum(amount)} AS amount
    FROM replace_order_fees
    GROUP BY ALL
)
SELECT *,
    amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY tenant, channel_id, month), 0)::DOUBLE AS share
FROM monthly
