SELECT city, isodow(order_date) AS weekday, order_hour, count(*) AS total_orders,
       count(DISTINCT order_date) AS active_days, count(DISTINCT (order_date, delivery_person_id)) AS partner_hours,
       round(10 * total_orders / active_days) / 10 AS avg_orders_per_day,
       round(100 * total_orders / partner_hours) / 100 AS orders_per_partner_hour,
       round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_pct
FROM (${reports/order_facts})
WHERE order_hour IS NOT NULL
GROUP BY 1, 2, 3
