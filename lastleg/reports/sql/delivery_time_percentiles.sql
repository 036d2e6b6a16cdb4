WITH sorted AS (
    SELECT city, road_traffic_density, count(*) AS n, list(minutes::DOUBLE ORDER BY minutes) AS times
    FROM (${reports/order_facts})
    WHERE minutes IS NOT NULL
    GROUP BY ALL
)
SELECT city, road_traffic_density, n AS timed_orders, times[(50 * n + 99) // 100] AS p50_min,
       times[(90 * n + 99) // 100] AS p90_min, times[(99 * n + 99) // 100] AS p99_min, times[n] AS max_min
FROM sorted
