SELECT * EXCLUDE (channel_id) FROM channel_order_summaries WHERE channel_id = 1
