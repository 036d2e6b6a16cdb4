WITH actual AS (${models/scored_orders}),
altered AS (
    SELECT 'one_other_delivery_at_most' AS scenario, * REPLACE (1 AS multiple_deliveries)
    FROM delivery_orders WHERE multiple_deliveries > 1
    UNION ALL
    SELECT 'routed_around_jams', * REPLACE ('High' AS road_traffic_density)
    FROM delivery_orders WHERE road_traffic_density = 'Jam'
    UNION ALL
    SELECT 'staffed_for_festivals', * REPLACE ('No' AS festival)
    FROM delivery_orders WHERE festival = 'Yes'
),
imagined AS (WITH delivery_orders AS (FROM altered) FROM (${models/scored_orders}))
SELECT scenario, actual.city, count(*) AS affected_orders,
       sum(actual.risk - imagined.risk)::DOUBLE AS cancellations_avoided,
       round(sum((actual.risk - imagined.risk) * actual.order_value_inr), 2)::DOUBLE AS revenue_gained_inr,
       round(10 * sum(actual.estimate - imagined.estimate) / count(actual.estimate)) / 10 AS avg_minutes_saved
FROM actual JOIN imagined USING (order_id)
GROUP BY ALL
