WITH months AS (
    SELECT city, month, region, count(*) AS total_orders,
           round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_pct, sum(revenue) AS earned,
           rank() OVER (PARTITION BY month ORDER BY sum(revenue) DESC) AS place
    FROM (${reports/order_facts}) JOIN city_dim USING (city)
    GROUP BY city, month, region
)
SELECT * EXCLUDE (earned, place), earned::DOUBLE AS revenue_inr, place AS revenue_rank,
       round(100000 * (earned - lag(earned) OVER w) / nullif(100 * lag(earned) OVER w, 0)) / 10 AS revenue_growth_pct,
       lag(place) OVER w - place AS rank_change
FROM months
WINDOW w AS (PARTITION BY city ORDER BY month)
