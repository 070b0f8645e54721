SELECT * EXCLUDE (sale_fee) FROM order_lines WHERE listing_id IS NOT NULL
