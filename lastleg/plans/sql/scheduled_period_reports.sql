WITH periods AS (
    SELECT *, unnest(['week', 'month']) AS grain,
           unnest([date_trunc('week', order_date), date_trunc('month', order_date)])::DATE AS period_start
    FROM (${reports/order_facts})
)
SELECT grain, period_start, count(*) AS total_orders, sum(delivered)::BIGINT AS delivered_orders,
       sum(cancelled)::BIGINT AS cancelled_orders,
       round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_pct,
       sum(revenue)::DOUBLE AS revenue_inr,
       round(100 * sum(revenue) / nullif(sum(delivered), 0)) / 100 AS avg_order_value_inr,
       round(10 * sum(minutes) / count(minutes)) / 10 AS avg_delivery_time_min,
       round(100000 * (sum(revenue) - lag(sum(revenue)) OVER w) / nullif(100 * lag(sum(revenue)) OVER w, 0)) / 10
           AS revenue_growth_pct
FROM periods
GROUP BY grain, period_start
WINDOW w AS (PARTITION BY grain ORDER BY period_start)
