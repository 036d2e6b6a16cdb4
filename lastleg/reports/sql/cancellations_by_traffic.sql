SELECT road_traffic_density, count(*) AS total_orders, sum(cancelled)::BIGINT AS cancelled_orders,
       round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_pct
FROM (${reports/order_facts})
GROUP BY ALL
ORDER BY cancellation_rate_pct DESC, road_traffic_density NULLS FIRST
