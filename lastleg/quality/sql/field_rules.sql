-- The declared order columns: kind, whether required, limit (length or greatest value), places, listed values.
SELECT * FROM (VALUES
    ('order_id', 'text', true, 15, NULL, []),
    ('delivery_person_id', 'text', true, 20, NULL, []),
    ('delivery_person_age', 'count', false, 255, 0, []),
    ('delivery_person_rating', 'number', false, 9.9, 1, []),
    ('city', 'text', true, 30, NULL, []),
    ('order_date', 'date', true, NULL, NULL, []),
    ('order_time', 'time', true, NULL, NULL, []),
    ('weather_conditions', 'text', false, 20, NULL, ['Sunny', 'Cloudy', 'Windy', 'Fog', 'Stormy', 'Sandstorms']),
    ('road_traffic_density', 'text', false, 10, NULL, ['Low', 'Medium', 'High', 'Jam']),
    ('vehicle_condition', 'count', false, 255, 0, []),
    ('type_of_order', 'text', false, 15, NULL, ['Meal', 'Snack', 'Drinks', 'Buffet']),
    ('type_of_vehicle', 'text', false, 20, NULL, ['motorcycle', 'scooter', 'electric_scooter', 'bicycle']),
    ('multiple_deliveries', 'count', false, 255, 0, []),
    ('festival', 'enum', false, NULL, NULL, ['Yes', 'No']),
    ('distance_km', 'number', false, 999.99, 2, []),
    ('order_value_inr', 'number', true, 999999.99, 2, []),
    ('payment_type', 'text', false, 10, NULL, ['UPI', 'Cash', 'Card', 'Wallet']),
    ('order_status', 'enum', true, NULL, NULL, ['Delivered', 'Cancelled']),
    ('cancellation_reason', 'text', false, 40, NULL,
     ['Customer Cancelled', 'Restaurant Delay', 'Delivery Partner Unavailable', 'Weather Disruption', 'Traffic Delay']),
    ('delivery_time_min', 'number', false, 9999.9, 1, [])
) AS rules(column_name, kind, required, maximum, places, listed)
