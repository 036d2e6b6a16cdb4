SELECT city, (2 * floor(distance_km / 2))::BIGINT AS from_km, count(*) AS timed_orders,
       round(10000 * count(*) FILTER (minutes <= 45) / count(*)) / 100 AS on_time_pct,
       round(10000 * sum(count(*) FILTER (minutes <= 45)) OVER w / sum(count(*)) OVER w) / 100 AS on_time_within_pct
FROM (${reports/order_facts})
WHERE minutes IS NOT NULL AND distance_km >= 0
GROUP BY city, from_km
WINDOW w AS (PARTITION BY city ORDER BY from_km)
