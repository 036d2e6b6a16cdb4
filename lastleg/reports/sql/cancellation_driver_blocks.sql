WITH shown AS (
    SELECT 1 AS block, 'road_traffic_density' AS dimension, unnest([1, 2, 3, 4]) AS position,
           unnest(['Low', 'Medium', 'High', 'Jam']) AS segment_value
    UNION ALL
    SELECT 2, 'weather_conditions', row_number() OVER (ORDER BY weather_conditions), weather_conditions
    FROM (SELECT DISTINCT weather_conditions FROM delivery_orders WHERE weather_conditions IS NOT NULL)
    UNION ALL
    SELECT 3, 'festival', unnest([1, 2]), unnest(['Yes', 'No'])
)
SELECT dimension, position, segment_value, count(cancelled) AS total_orders,
       coalesce(sum(cancelled), 0)::BIGINT AS cancelled_orders,
       round(10000 * sum(cancelled) / count(cancelled)) / 100 AS cancellation_rate_pct
FROM shown LEFT JOIN (${reports/order_segments}) USING (dimension, segment_value)
GROUP BY block, dimension, position, segment_value
ORDER BY block, position
