SELECT CASE grouping(region, city, month) WHEN 0 THEN 'month' WHEN 1 THEN 'city' WHEN 3 THEN 'region' ELSE 'all' END
           AS level,
       region, city, month, count(*) AS total_orders, count(DISTINCT delivery_person_id) AS active_partners,
       round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_pct, sum(revenue)::DOUBLE AS revenue_inr,
       round(10 * sum(minutes) / count(minutes)) / 10 AS avg_delivery_time_min
FROM (${reports/order_facts}) LEFT JOIN city_dim USING (city)
GROUP BY ROLLUP (region, city, month)
HAVING count(*) > 0
