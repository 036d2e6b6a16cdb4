WITH cells AS (
    SELECT road_traffic_density, multiple_deliveries::BIGINT AS multiple_deliveries, count(*) AS delivered_orders,
           10 * sum(minutes) / count(minutes) AS tenths
    FROM (${reports/order_facts})
    WHERE delivered = 1
    GROUP BY ALL
)
SELECT * EXCLUDE (tenths), round(tenths) / 10 AS avg_delivery_time_min,
       rank() OVER (ORDER BY tenths DESC NULLS LAST) AS delay_rank,
       rank() OVER (ORDER BY round(tenths) DESC NULLS LAST) AS delay_rank_rounded
FROM cells
ORDER BY delay_rank, road_traffic_density NULLS FIRST, multiple_deliveries NULLS FIRST
