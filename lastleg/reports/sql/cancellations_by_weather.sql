SELECT weather_conditions, count(*) AS total_orders,
       round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_pct
FROM (${reports/order_facts})
GROUP BY ALL
ORDER BY cancellation_rate_pct DESC, weather_conditions NULLS FIRST
