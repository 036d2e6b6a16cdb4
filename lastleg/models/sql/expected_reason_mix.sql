SELECT order_id, reason AS cancellation_reason, weight / sum(weight) OVER (PARTITION BY order_id) AS probability
FROM (
    SELECT order_id,
           unnest(['Customer Cancelled', 'Restaurant Delay', 'Delivery Partner Unavailable', 'Weather Disruption',
                   'Traffic Delay']) AS reason,
           unnest([0.32, 0.22, 0.16, 0.18 + if(weather_conditions IN ('Fog', 'Stormy', 'Sandstorms'), 0.15, 0),
                   0.12 + if(road_traffic_density IN ('High', 'Jam'), 0.15, 0)]) AS weight
    FROM delivery_orders
)
