SELECT DISTINCT * EXCLUDE (recorded_at) FROM order_feed
