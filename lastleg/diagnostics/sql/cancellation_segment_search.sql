WITH facts AS (${reports/order_facts}),
segments AS (
    SELECT city, road_traffic_density, weather_conditions, festival, multiple_deliveries::BIGINT AS multiple_deliveries,
           type_of_vehicle, count(*) AS total_orders, sum(cancelled)::BIGINT AS cancelled_orders,
           cancelled_orders * (SELECT count(*) FROM facts) AS observed,
           total_orders * (SELECT sum(cancelled) FROM facts) AS expected,
           6 - bit_count(grouping(city, road_traffic_density, weather_conditions, festival, multiple_deliveries,
                                  type_of_vehicle)) AS fixed
    FROM facts
    GROUP BY CUBE (city, road_traffic_density, weather_conditions, festival, multiple_deliveries, type_of_vehicle)
)
SELECT * EXCLUDE (observed, expected, fixed),
       round(10000 * cancelled_orders / total_orders) / 100 AS cancellation_rate_pct,
       round(100 * observed / expected) / 100 AS lift
FROM segments
WHERE fixed BETWEEN 1 AND 3 AND total_orders >= 20 AND cancelled_orders > 0 AND observed >= 2 * expected
  AND fixed = list_count([city, road_traffic_density, weather_conditions, festival, multiple_deliveries::VARCHAR,
                          type_of_vehicle])
