SELECT dimension, segment_value, count(*) AS total_orders,
       round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_pct
FROM (${reports/order_segments})
GROUP BY ALL
ORDER BY dimension, cancellation_rate_pct DESC, segment_value NULLS FIRST
