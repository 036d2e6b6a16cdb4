SELECT order_status, count(*) AS orders, round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS share_pct
FROM delivery_orders
GROUP BY order_status
ORDER BY orders DESC, order_status
