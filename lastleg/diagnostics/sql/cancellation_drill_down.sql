WITH RECURSIVE tagged AS (
    SELECT month, cancelled,
           ['city=' || city, 'road_traffic_density=' || road_traffic_density,
            'weather_conditions=' || weather_conditions, 'festival=' || festival,
            'multiple_deliveries=' || multiple_deliveries, 'type_of_vehicle=' || type_of_vehicle] AS tags
    FROM (${reports/order_facts})
),
steps AS (
    SELECT DISTINCT month, []::VARCHAR[] AS path, 0::BIGINT AS n, 0::BIGINT AS c, 0::DOUBLE AS excess FROM tagged
    UNION ALL
    SELECT month, list_append(path, tag), count(*), sum(cancelled),
           (sum(cancelled) * all_orders - count(*) * all_cancelled) / all_orders AS gain
    FROM (
        SELECT *, unnest(tags) AS tag
        FROM (
            SELECT month, path, tags, cancelled, count(*) OVER (PARTITION BY month) AS all_orders,
                   sum(cancelled) OVER (PARTITION BY month) AS all_cancelled
            FROM steps JOIN tagged USING (month)
            WHERE list_has_all(tags, path)
        )
    )
    WHERE tag IS NOT NULL
    GROUP BY month, path, tag, all_orders, all_cancelled
    HAVING count(*) >= 20 AND gain > 0
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY gain DESC, tag) = 1
)
SELECT month, len(path) AS step, split_part(path[-1], '=', 1) AS dimension,
       substr(path[-1], len(dimension) + 2) AS segment_value, n AS total_orders, c AS cancelled_orders,
       excess AS excess_cancellations
FROM steps
WHERE len(path) > 0
