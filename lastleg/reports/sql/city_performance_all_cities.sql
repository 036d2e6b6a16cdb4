SELECT city, region, count(*) AS total_orders,
       round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_pct,
       sum(revenue)::DOUBLE AS revenue_inr,
       rank() OVER (ORDER BY sum(revenue) DESC) AS revenue_rank
FROM (${reports/order_facts}) LEFT JOIN city_dim USING (city)
GROUP BY city, region
ORDER BY city
