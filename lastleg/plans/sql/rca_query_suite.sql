WITH results(report, key_1, key_2, orders, figure) AS (
    SELECT 'traffic', road_traffic_density, NULL::VARCHAR, total_orders, cancellation_rate_pct
    FROM (${reports/cancellations_by_traffic})
    UNION ALL
    SELECT 'weather', weather_conditions, NULL, total_orders, cancellation_rate_pct
    FROM (${reports/cancellations_by_weather})
    UNION ALL
    SELECT 'festival', festival, NULL, total_orders, cancellation_rate_pct
    FROM (${reports/festival_effect})
    UNION ALL
    SELECT 'city', segment_value, NULL, total_orders, cancellation_rate_pct
    FROM (${reports/cancellations_by_segment})
    WHERE dimension = 'city'
    UNION ALL
    SELECT 'reason', cancellation_reason, NULL, occurrences, pct_of_cancellations
    FROM (${reports/cancellation_pareto})
    UNION ALL
    SELECT 'delay', road_traffic_density, multiple_deliveries::VARCHAR, delivered_orders, avg_delivery_time_min
    FROM (${reports/delay_drivers})
    UNION ALL
    SELECT 'hotspot', *
    FROM (${reports/traffic_weather_hotspots})
)
SELECT report,
       row_number() OVER (PARTITION BY report ORDER BY figure DESC NULLS LAST, key_1 NULLS FIRST, key_2 NULLS FIRST)
           AS position,
       key_1, key_2, orders, figure
FROM results
