WITH segments AS (
    SELECT dimension, value, count(*) AS n, sum(cancelled) AS c,
           n * sum(c) OVER (PARTITION BY dimension) / sum(n) OVER (PARTITION BY dimension) AS expected
    FROM (
        SELECT cancelled, city, road_traffic_density, weather_conditions, festival, type_of_vehicle, type_of_order,
               payment_type, multiple_deliveries::VARCHAR AS multiple_deliveries,
               vehicle_condition::VARCHAR AS vehicle_condition
        FROM (${reports/order_facts})
    ) UNPIVOT (value FOR dimension IN (COLUMNS(* EXCLUDE (cancelled))))
    GROUP BY dimension, value
)
SELECT dimension, count(value) AS segments,
       CASE WHEN count(*) > 1 AND sum(c) BETWEEN 1 AND sum(n) - 1
            THEN sum((c - expected) ** 2 / expected + (c - expected) ** 2 / (n - expected)) END AS chi_square,
       sqrt(chi_square / sum(n)) AS cramers_v,
       first(value ORDER BY c / n DESC, value) FILTER (n >= 20) AS worst_value,
       max(100 * c / n) FILTER (n >= 20) AS worst_rate_pct
FROM unnest(['city', 'road_traffic_density', 'weather_conditions', 'festival', 'type_of_vehicle', 'type_of_order',
             'payment_type', 'multiple_deliveries', 'vehicle_condition']) AS names(dimension)
LEFT JOIN segments USING (dimension)
GROUP BY dimension
