WITH delivery_orders AS (${quality/feed_orders}),
paused AS (
    SELECT *, placed_at > lag(placed_at) OVER w + INTERVAL 120 MINUTES AS starts_shift
    FROM (${reports/order_facts})
    WHERE placed_at IS NOT NULL
    WINDOW w AS (PARTITION BY delivery_person_id ORDER BY placed_at)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_shift) OVER (PARTITION BY delivery_person_id ORDER BY placed_at) AS shift
    FROM paused
)
SELECT delivery_person_id, min(placed_at) AS shift_start, max(placed_at) AS last_order_at, count(*) AS total_orders,
       sum(cancelled)::BIGINT AS cancelled_orders, sum(revenue)::DOUBLE AS revenue_inr
FROM numbered
GROUP BY delivery_person_id, shift
