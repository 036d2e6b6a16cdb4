WITH periods AS (
    SELECT if(order_status = 'Delivered', order_value_inr, 0) AS revenue, unnest(['week', 'month']) AS grain,
           unnest([date_trunc('week', order_date), date_trunc('month', order_date)])::DATE AS period_start,
           recorded_at::DATE - unnest([date_trunc('week', order_date)::DATE + 6, last_day(order_date)]) AS days_late
    FROM (SELECT DISTINCT * FROM order_feed)
)
SELECT grain, period_start, count(*) AS total_orders, count(*) FILTER (days_late > 0) AS late_orders,
       round(10000 * late_orders / total_orders) / 100 AS late_pct,
       sum(if(days_late > 0, revenue, 0))::DOUBLE AS late_revenue_inr, greatest(max(days_late), 0) AS settled_after_days
FROM periods
GROUP BY grain, period_start
