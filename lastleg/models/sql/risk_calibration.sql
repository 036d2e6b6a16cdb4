SELECT month, risk AS cancellation_risk, count(*) AS total_orders, sum(cancelled)::BIGINT AS cancelled_orders,
       sum(risk)::DOUBLE AS expected_cancellations,
       round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_pct,
       round(10000 * sum(cancelled) / (100 * sum(risk))) / 100 AS observed_to_expected
FROM (${models/scored_orders})
GROUP BY month, risk
