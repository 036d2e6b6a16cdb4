WITH cells AS (
    SELECT list_position(['Low', 'Medium', 'High', 'Jam'], road_traffic_density) AS level,
           road_traffic_density, multiple_deliveries::BIGINT AS multiple_deliveries, count(*) AS delivered_orders,
           10 * sum(minutes) / count(minutes) AS tenths
    FROM (${reports/order_facts})
    WHERE delivered = 1 AND level > 0 AND multiple_deliveries IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY level, multiple_deliveries) AS position, * EXCLUDE (level, tenths),
       round(tenths) / 10 AS avg_delivery_time_min, rank() OVER (ORDER BY tenths DESC NULLS LAST) AS delay_rank
FROM cells
ORDER BY position
