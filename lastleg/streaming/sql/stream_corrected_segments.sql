WITH corrected AS (${plans/merge_order_changes})
SELECT dimension, segment_value, count(*) AS total_orders, sum(cancelled)::BIGINT AS cancelled_orders,
       round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_pct
FROM (WITH delivery_orders AS (FROM corrected) FROM (${reports/order_segments}))
GROUP BY dimension, segment_value
