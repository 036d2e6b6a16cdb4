SELECT city, round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_pct,
       round(10 * sum(minutes) / count(minutes)) / 10 AS avg_delivery_time_min
FROM (${reports/order_facts})
GROUP BY ALL
ORDER BY cancellation_rate_pct DESC, city
