SELECT festival, count(*) AS total_orders,
       if(festival IS NULL, NULL, round(10 * count(*) / count(DISTINCT order_date)) / 10) AS avg_orders_per_day,
       round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_pct
FROM (${reports/order_facts})
GROUP BY festival
ORDER BY festival NULLS FIRST
