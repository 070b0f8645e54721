SELECT tenant, run_id, order_sn AS order_id,
    coalesce(
        {filled_amount(doc -> '$.response.buyer_payment_info.buyer_total_amount')},
        {filled_amount(doc -> '$.response.order_income.buyer_total_amount')}
    ) AS buyer_total,
    {amount(doc -> '$.response.order_income.commission_fee')} AS commission_fee,
    {amount(doc -> '$.response.order_income.seller_transaction_fee')} AS seller_transaction_fee,
    {amount(doc -> '$.response.order_income.service_fee')} AS service_fee,
    {amount(doc -> '$.response.order_income.actual_shipping_fee')} AS actual_shipping_fee,
    {amount(doc -> '$.response.order_income.fbs_fee')} AS fbs_fee,
    {amount(doc -> '$.response.order_income.order_ams_commission_fee')} AS order_ams_commission_fee
FROM current_responses
WHERE feed = 'shopee_escrows'
