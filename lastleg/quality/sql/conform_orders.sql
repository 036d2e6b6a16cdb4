SELECT row_id, f['order_id'] AS order_id, f['delivery_person_id'] AS delivery_person_id,
       f['delivery_person_age']::SMALLINT AS delivery_person_age,
       f['delivery_person_rating']::DECIMAL(2, 1) AS delivery_person_rating,
       f['city'] AS city, f['order_date']::DATE AS order_date, f['order_time'] AS order_time,
       f['weather_conditions'] AS weather_conditions, f['road_traffic_density'] AS road_traffic_density,
       f['vehicle_condition']::SMALLINT AS vehicle_condition, f['type_of_order'] AS type_of_order,
       f['type_of_vehicle'] AS type_of_vehicle, f['multiple_deliveries']::SMALLINT AS multiple_deliveries,
       f['festival'] AS festival, f['distance_km']::DECIMAL(5, 2) AS distance_km,
       f['order_value_inr']::DECIMAL(8, 2) AS order_value_inr, f['payment_type'] AS payment_type,
       f['order_status'] AS order_status, f['cancellation_reason'] AS cancellation_reason,
       f['delivery_time_min']::DECIMAL(5, 1) AS delivery_time_min, is_valid
FROM (
    SELECT row_id, map_from_entries(list((column_name, value))) AS f, count(rule) = 0 AS is_valid
    FROM (${quality/judged_fields})
    GROUP BY row_id
)
