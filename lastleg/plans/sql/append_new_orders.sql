SELECT * FROM delivery_orders
UNION ALL
SELECT * FROM (${quality/feed_orders}) ANTI JOIN delivery_orders USING (order_id)
