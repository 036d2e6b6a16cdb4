SELECT column_name, value, count(*) AS orders,
       round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY column_name)) / 100 AS share_pct,
       row_number() OVER (PARTITION BY column_name ORDER BY value) AS sorted_position,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS frequency_position
FROM delivery_orders UNPIVOT (
    value FOR column_name IN (
        city, weather_conditions, road_traffic_density, type_of_order, type_of_vehicle, festival, payment_type,
        order_status, cancellation_reason
    )
)
GROUP BY column_name, value
