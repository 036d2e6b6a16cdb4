SELECT road_traffic_density, weather_conditions, count(*) AS total_orders,
       round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_pct
FROM (${reports/order_facts})
GROUP BY ALL
HAVING total_orders >= 20
ORDER BY cancellation_rate_pct DESC, road_traffic_density NULLS FIRST, weather_conditions NULLS FIRST
LIMIT 15
