WITH delivery_orders AS (${quality/feed_orders}),
windows AS (
    SELECT city, cancelled, date_trunc('hour', placed_at) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM (${reports/order_facts})
    WHERE placed_at IS NOT NULL
)
SELECT city, window_start, count(*) AS total_orders, sum(cancelled)::BIGINT AS cancelled_orders,
       round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_pct,
       count(*) >= 20 AND 5 * sum(cancelled) >= count(*) AS is_alert
FROM windows
GROUP BY city, window_start
