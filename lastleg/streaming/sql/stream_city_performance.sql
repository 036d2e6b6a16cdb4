WITH delivery_orders AS (${quality/feed_orders})
SELECT * FROM (${reports/city_performance})
