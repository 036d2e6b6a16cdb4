SELECT month, city, count(*) AS total_orders, sum(delivered)::BIGINT AS delivered_orders,
       sum(cancelled)::BIGINT AS cancelled_orders,
       round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_pct,
       sum(revenue)::DOUBLE AS revenue_inr,
       round(100 * sum(revenue) / nullif(sum(delivered), 0)) / 100 AS avg_order_value_inr,
       round(10 * sum(minutes) / count(minutes)) / 10 AS avg_delivery_time_min
FROM (${reports/order_facts})
GROUP BY month, city
