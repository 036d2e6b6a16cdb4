-- Every order once under each of its four segments.
SELECT month, cancelled,
       unnest(['road_traffic_density', 'weather_conditions', 'festival', 'city']) AS dimension,
       unnest([road_traffic_density, weather_conditions, festival, city]) AS segment_value
FROM (${reports/order_facts})
