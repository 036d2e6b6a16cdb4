SELECT count(*) AS total_orders,
       coalesce(sum(delivered), 0)::BIGINT AS delivered_orders,
       coalesce(sum(cancelled), 0)::BIGINT AS cancelled_orders,
       round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_pct,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue_inr,
       round(100 * sum(revenue) / nullif(sum(delivered), 0)) / 100 AS avg_order_value_inr,
       round(10 * sum(minutes) / count(minutes)) / 10 AS avg_delivery_time_min
FROM (${reports/order_facts})
