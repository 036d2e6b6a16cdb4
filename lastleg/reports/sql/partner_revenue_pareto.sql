WITH partners AS (
    SELECT delivery_person_id, count(*) AS delivered_orders, sum(revenue) AS earned
    FROM (${reports/order_facts})
    WHERE delivered = 1
    GROUP BY ALL
)
SELECT delivery_person_id, delivered_orders, earned::DOUBLE AS revenue_handled_inr, rank() OVER w AS revenue_rank,
       (sum(earned) OVER w)::DOUBLE AS cumulative_revenue_inr,
       round(100000 * sum(earned) OVER w / nullif(100 * sum(earned) OVER (), 0)) / 10 AS cumulative_pct
FROM partners
WINDOW w AS (ORDER BY earned DESC)
