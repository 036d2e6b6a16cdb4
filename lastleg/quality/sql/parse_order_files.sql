WITH bound AS (
    SELECT file_id, line_no, coalesce(len(fields) = len(header), false) AS well_formed, column_name,
           CASE WHEN NOT well_formed THEN NULL
                WHEN list_contains(header, column_name) THEN nullif(fields[list_position(header, column_name)], '')
                WHEN column_name = 'festival' THEN 'No' END AS text
    FROM (
        SELECT *, unnest((SELECT list(column_name) FROM (${quality/field_rules}))) AS column_name
        FROM (${quality/split_lines})
        WHERE NOT is_header
    )
)
SELECT *
FROM bound PIVOT (
    first(text) FOR column_name IN (
        order_id, delivery_person_id, delivery_person_age, delivery_person_rating, city, order_date, order_time,
        weather_conditions, road_traffic_density, vehicle_condition, type_of_order, type_of_vehicle,
        multiple_deliveries, festival, distance_km, order_value_inr, payment_type, order_status,
        cancellation_reason, delivery_time_min
    )
)
