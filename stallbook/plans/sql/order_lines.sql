-- The lines of kept payloads, those without a listing included.
WITH members AS (
    SELECT *, json_extract(line, [
        '$.item.id', '$.quantity', '$.unit_price', '$.item.seller_sku', '$.item.title',
        '$.item.listing_type_id', '$.sale_fee'
    ]) AS member
    FROM kept_payloads, unnest({elements(raw -> 'order_items')}) WITH ORDINALITY AS element (line, place)
    WHERE channel_id = 1
    UNION ALL
    SELECT *, json_extract(line, [
        '$.item_id', '$.model_quantity_purchased', '$.model_discounted_price', '$.item_sku', '$.item_name'
    ])
    FROM kept_payloads, unnest({elements(raw -> 'item_list')}) WITH ORDINALITY AS element (line, place)
    WHERE channel_id = 2
)
SELECT tenant, run_id, channel_id, order_id, (place - 1)::INTEGER AS line_no, fetch_seq, position,
    {filled_text(member[1])} AS listing_id,
    coalesce({filled_whole(member[2])}, 1) AS quantity,
    coalesce({amount(member[3])}, 0) AS unit_price,
    left(coalesce({filled_text(member[4])}, ''), 100) AS sku,
    left(coalesce({filled_text(member[5])}, ''), 255) AS title,
    left(coalesce({filled_text(member[6])}, ''), 50) AS listing_type,
    {amount(member[7])} AS sale_fee
FROM members
