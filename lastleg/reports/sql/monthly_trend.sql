WITH months AS (
    SELECT month, count(*) AS orders, sum(cancelled)::BIGINT AS cancellations, sum(revenue) AS earned,
           lag(sum(revenue)) OVER (ORDER BY month) AS previous
    FROM (${reports/order_facts})
    GROUP BY month
)
SELECT month, orders AS total_orders, cancellations AS cancelled_orders, earned::DOUBLE AS revenue_inr,
       round(10000 * cancellations / orders) / 100 AS cancellation_rate_pct,
       (earned - previous)::DOUBLE AS revenue_change_vs_prev_month,
       round(100000 * (earned - previous) / nullif(100 * previous, 0)) / 10 AS revenue_growth_pct
FROM months
ORDER BY month
