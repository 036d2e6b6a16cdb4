WITH sorted AS (
    SELECT month, city, count(*) AS n, list(minutes::DOUBLE ORDER BY minutes) AS times
    FROM (${reports/order_facts})
    WHERE minutes IS NOT NULL
    GROUP BY GROUPING SETS ((month, city), (month))
)
SELECT month, city, n AS timed_orders, times[(50 * n + 99) // 100] AS p50_min,
       times[(90 * n + 99) // 100] AS p90_min, times[(99 * n + 99) // 100] AS p99_min
FROM sorted
