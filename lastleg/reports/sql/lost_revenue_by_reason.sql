WITH facts AS (
    SELECT *, nullif(cancellation_reason, '') AS reason,
           sum(order_value_inr) OVER (PARTITION BY month, region) AS booked
    FROM (${reports/order_facts}) LEFT JOIN city_dim USING (city)
)
SELECT month, region, reason AS cancellation_reason, count(*) AS cancelled_orders,
       sum(order_value_inr)::DOUBLE AS lost_value_inr,
       round(1000000 * sum(order_value_inr) / nullif(100 * booked, 0)) / 100 AS lost_pct_of_booked,
       rank() OVER (PARTITION BY month, region ORDER BY sum(order_value_inr) DESC) AS loss_rank
FROM facts
WHERE cancelled = 1
GROUP BY month, region, reason, booked
