WITH days AS (
    SELECT city, order_date, order_date IN (SELECT festival_date FROM festival_calendar) AS is_festival,
           count(*) AS n, count(DISTINCT delivery_person_id) AS partners, sum(cancelled) AS lost
    FROM (${reports/order_facts})
    GROUP BY city, order_date
)
SELECT feast.city, feast.order_date AS festival_date, feast.n AS total_orders, feast.partners AS active_partners,
       round(10000 * feast.lost / feast.n) / 100 AS cancellation_rate_pct, count(usual.n) AS baseline_days,
       round(10 * sum(usual.n) / count(usual.n)) / 10 AS baseline_orders,
       round(10 * sum(usual.partners) / count(usual.n)) / 10 AS baseline_partners,
       round(10000 * sum(usual.lost) / sum(usual.n)) / 100 AS baseline_rate_pct
FROM days AS feast
LEFT JOIN days AS usual
  ON usual.city = feast.city AND isodow(usual.order_date) = isodow(feast.order_date) AND NOT usual.is_festival
WHERE feast.is_festival
GROUP BY ALL
