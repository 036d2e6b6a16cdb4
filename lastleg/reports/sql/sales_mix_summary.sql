WITH facts AS (${reports/order_facts})
SELECT ['both', 'type_of_order', 'payment_type', 'all'][grouping(type_of_order, payment_type) + 1] AS level,
       type_of_order, payment_type, count(*) AS total_orders,
       round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_pct, sum(revenue)::DOUBLE AS revenue_inr,
       round(100 * sum(revenue) / nullif(sum(delivered), 0)) / 100 AS avg_order_value_inr,
       round(1000000 * sum(revenue) / (SELECT nullif(100 * sum(revenue), 0) FROM facts)) / 100 AS revenue_share_pct
FROM facts
GROUP BY CUBE (type_of_order, payment_type)
HAVING count(*) > 0
