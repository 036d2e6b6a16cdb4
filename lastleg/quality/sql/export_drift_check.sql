WITH both_sides AS (
    SELECT *, false AS is_new FROM delivery_orders
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM (${quality/first_valid_records})
    UNION ALL BY NAME
    -- A row of neither side, so that every column is listed even without orders.
    SELECT NULL::BOOLEAN AS is_new
), fields AS (
    SELECT is_new, column_name, nullif(word, '') AS word, NULL::DOUBLE AS amount
    FROM both_sides UNPIVOT INCLUDE NULLS (word FOR column_name IN (
        city, weather_conditions, road_traffic_density, type_of_order, type_of_vehicle, festival, payment_type,
        order_status, cancellation_reason))
    UNION ALL
    SELECT is_new, column_name, NULL, amount
    FROM both_sides UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
        delivery_person_age, delivery_person_rating, vehicle_condition, multiple_deliveries, distance_km,
        order_value_inr, delivery_time_min))
), counts AS (
    SELECT column_name, word, amount, word IS NOT NULL OR amount IS NOT NULL AS filled,
           count(*) FILTER (NOT is_new) AS s, count(*) FILTER (is_new) AS n
    FROM fields
    GROUP BY ALL
), shares AS (
    SELECT *, nullif(sum(if(filled, s, 0)) OVER whole, 0) AS s_all,
           nullif(sum(if(filled, n, 0)) OVER whole, 0) AS n_all,
           sum(s) OVER so_far AS s_up_to, sum(n) OVER so_far AS n_up_to,
           amount BETWEEN min(if(s > 0, amount, NULL)) OVER whole AND max(if(s > 0, amount, NULL)) OVER whole AS inside
    FROM counts
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY amount NULLS LAST)
)
SELECT column_name,
       sum(if(filled, s, 0))::BIGINT AS stored_filled, sum(if(filled, 0, s))::BIGINT AS stored_missing,
       sum(if(filled, n, 0))::BIGINT AS new_filled, sum(if(filled, 0, n))::BIGINT AS new_missing,
       sum(if(filled AND NOT coalesce(inside, s > 0), n, 0))::BIGINT AS new_outside,
       coalesce(sum(abs(s / s_all - n / n_all)) FILTER (word IS NOT NULL) / 2,
                max(abs(s_up_to / s_all - n_up_to / n_all)) FILTER (amount IS NOT NULL)) AS drift
FROM shares
GROUP BY column_name
