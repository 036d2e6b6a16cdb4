WITH cells AS (
    SELECT road_traffic_density, weather_conditions AS sky, round(10000 * sum(cancelled) / count(*)) / 100 AS rate
    FROM (${reports/order_facts})
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT position::BIGINT AS position, road_traffic_density,
       max(rate) FILTER (sky = 'Sunny') AS sunny_pct, max(rate) FILTER (sky = 'Cloudy') AS cloudy_pct,
       max(rate) FILTER (sky = 'Windy') AS windy_pct, max(rate) FILTER (sky = 'Fog') AS fog_pct,
       max(rate) FILTER (sky = 'Stormy') AS stormy_pct, max(rate) FILTER (sky = 'Sandstorms') AS sandstorms_pct
FROM (VALUES (1, 'Low'), (2, 'Medium'), (3, 'High'), (4, 'Jam')) AS levels(position, road_traffic_density)
LEFT JOIN cells USING (road_traffic_density)
GROUP BY ALL
ORDER BY position
