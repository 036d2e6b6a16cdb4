WITH facts AS (${reports/order_facts}),
keyed AS (
    SELECT unnest(['month', 'city', 'hour']) AS report, unnest([month, city, order_hour::VARCHAR]) AS row_key,
           * FROM facts
    UNION ALL
    SELECT 'partner', delivery_person_id, *
    FROM facts SEMI JOIN (${reports/partner_leaderboard}) USING (delivery_person_id)
    WHERE delivered = 1
)
SELECT report, row_key, count(*) AS total_orders,
       round(10000 * sum(cancelled) / count(*)) / 100 AS cancellation_rate_pct,
       sum(revenue)::DOUBLE AS revenue_inr, round(10 * sum(minutes) / count(minutes)) / 10 AS avg_delivery_time_min,
       revenue_growth_pct, revenue_rank
FROM keyed
LEFT JOIN (${reports/monthly_trend}) AS trend ON trend.month = if(report = 'month', row_key, NULL)
LEFT JOIN (${reports/city_performance}) AS ranked ON ranked.city = if(report = 'city', row_key, NULL)
WHERE report <> 'city' OR revenue_rank IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'headline', '', total_orders, cancellation_rate_pct, revenue_inr, avg_delivery_time_min, NULL, NULL
FROM (${reports/headline_kpis})
