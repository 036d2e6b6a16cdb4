WITH delivery_orders AS (${quality/first_valid_records}),
facts AS (${reports/order_facts}),
summary AS (
    SELECT [count(*), coalesce(sum(delivered), 0), coalesce(sum(cancelled), 0), 100 * avg(cancelled),
            coalesce(sum(revenue), 0), avg(revenue) FILTER (delivered = 1), avg(minutes)] AS figures
    FROM facts
)
SELECT 'kpi_summary' AS sheet,
       unnest(['total_orders', 'delivered_orders', 'cancelled_orders', 'cancellation_rate_pct', 'revenue_inr',
               'avg_order_value_inr', 'avg_delivery_time_min']) AS label,
       unnest(figures)::DOUBLE AS value
FROM summary
UNION ALL
SELECT 'monthly_trend', month, sum(revenue) FROM facts GROUP BY month
UNION ALL
SELECT 'city_performance', city, sum(revenue) FROM facts GROUP BY city
UNION ALL
SELECT 'rca_' || regexp_extract(dimension, 'traffic|weather|festival'), segment_value,
       100 * cancelled_orders / nullif(total_orders, 0)
FROM (${reports/cancellation_driver_blocks})
UNION ALL
SELECT 'cancellation_reasons', cancellation_reason, occurrences FROM (${reports/cancellation_reasons})
UNION ALL
SELECT 'delay_drivers', road_traffic_density || '|' || multiple_deliveries, avg(minutes)
FROM facts
WHERE delivered = 1 AND road_traffic_density IN ('Low', 'Medium', 'High', 'Jam') AND multiple_deliveries IS NOT NULL
GROUP BY road_traffic_density, multiple_deliveries
