SELECT region, city, tier::BIGINT AS tier, count(*) AS total_orders, sum(revenue)::DOUBLE AS revenue_inr,
       round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_pct,
       rank() OVER (ORDER BY sum(revenue) DESC) AS revenue_rank
FROM (${reports/order_facts}) JOIN city_dim USING (city)
GROUP BY region, city, tier
ORDER BY revenue_rank, city
