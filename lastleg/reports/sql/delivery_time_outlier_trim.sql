WITH RECURSIVE trimmed AS (
    SELECT road_traffic_density, multiple_deliveries::BIGINT AS multiple_deliveries, count(*) AS timed_orders,
           0::BIGINT AS rounds, list((10 * minutes)::HUGEINT) AS kept
    FROM (${reports/order_facts})
    WHERE minutes IS NOT NULL
    GROUP BY 1, 2
    UNION ALL
    SELECT road_traffic_density, multiple_deliveries, timed_orders, rounds + 1, inside
    FROM (
        SELECT *, list_filter(kept, lambda x: (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)) AS inside
        FROM (
            SELECT *, len(kept) AS n, list_sum(kept) AS s, list_sum(list_transform(kept, lambda x: x * x)) AS q
            FROM trimmed
        )
    )
    WHERE len(inside) < n
)
SELECT road_traffic_density, multiple_deliveries, timed_orders, len(kept) AS kept_orders, rounds,
       list_min(kept) / 10 AS min_kept_min, list_max(kept) / 10 AS max_kept_min,
       round(list_sum(kept) / len(kept)) / 10 AS trimmed_avg_min
FROM trimmed
QUALIFY rounds = max(rounds) OVER (PARTITION BY road_traffic_density, multiple_deliveries)
