SELECT *,
       least(0.55, 0.05 + coalesce(MAP {'High': 0.05, 'Jam': 0.10}[road_traffic_density], 0)
             + coalesce(MAP {'Fog': 0.04, 'Stormy': 0.09, 'Sandstorms': 0.09}[weather_conditions], 0)
             + if(festival = 'Yes', 0.06, 0) + if(multiple_deliveries >= 2, 0.03, 0))::DECIMAL(3, 2) AS risk,
       18 + 1.6 * distance_km + 4.5 * multiple_deliveries + if(festival = 'Yes', 6, 0)
          + MAP {'Low': 0, 'Medium': 4, 'High': 9, 'Jam': 16}[road_traffic_density]
          + MAP {'Sunny': 0, 'Cloudy': 1, 'Windy': 2, 'Fog': 6, 'Stormy': 10, 'Sandstorms': 9}[weather_conditions]
           AS unlimited,
       if(unlimited IS NULL, NULL, round(least(greatest(unlimited, 10), 90), 1)) AS estimate
FROM (${reports/order_facts})
