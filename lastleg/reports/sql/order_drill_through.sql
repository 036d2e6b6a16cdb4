SELECT *
FROM delivery_orders
WHERE order_status = 'Cancelled' AND road_traffic_density = 'Jam' AND weather_conditions IN ('Stormy', 'Sandstorms')
  AND order_date BETWEEN DATE '2026-03-01' AND DATE '2026-06-30'
