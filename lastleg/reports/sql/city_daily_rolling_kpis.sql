SELECT days.city, days.order_date, total_orders, count(*) AS orders_7d, sum(revenue)::DOUBLE AS revenue_7d_inr,
       round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_7d_pct,
       count(DISTINCT delivery_person_id) AS active_partners_7d
FROM (SELECT city, order_date, count(*) AS total_orders FROM delivery_orders GROUP BY ALL) AS days
JOIN (${reports/order_facts}) AS facts
  ON facts.city = days.city AND facts.order_date BETWEEN days.order_date - 6 AND days.order_date
GROUP BY ALL
