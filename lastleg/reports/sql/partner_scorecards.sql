SELECT delivery_person_id, count(*) AS delivered_orders,
       round(100 * sum(delivery_person_rating) / count(delivery_person_rating)) / 100 AS avg_rating,
       round(10 * sum(minutes) / count(minutes)) / 10 AS avg_delivery_time_min,
       sum(revenue)::DOUBLE AS revenue_handled_inr
FROM (${reports/order_facts})
WHERE delivered = 1
GROUP BY ALL
