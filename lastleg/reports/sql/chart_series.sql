SELECT 'orders_by_month' AS chart, row_number() OVER (ORDER BY month) AS position, month AS category,
       total_orders::DOUBLE AS value
FROM (${reports/monthly_trend})
UNION ALL
SELECT 'revenue_by_city', row_number() OVER (ORDER BY city), city, sum(revenue)::DOUBLE
FROM (${reports/order_facts})
GROUP BY city
UNION ALL
SELECT 'rate_by_traffic', position, segment_value, cancellation_rate_pct
FROM (${reports/cancellation_driver_blocks})
WHERE dimension = 'road_traffic_density'
UNION ALL
SELECT 'cancellations_by_reason', position, cancellation_reason, occurrences
FROM (${reports/cancellation_reasons})
