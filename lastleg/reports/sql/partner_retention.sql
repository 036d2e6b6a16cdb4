WITH starts AS (
    SELECT delivery_person_id, min(order_date) AS first_day, strftime(first_day, '%Y-%m') AS cohort_month
    FROM delivery_orders
    GROUP BY delivery_person_id
), cohorts AS (
    SELECT cohort_month, count(*) AS cohort_size,
           date_diff('month', min(first_day), (SELECT max(order_date) FROM delivery_orders)) AS age
    FROM starts
    GROUP BY cohort_month
), worked AS (
    SELECT cohort_month, date_diff('month', first_day, order_date) AS months_since_start, delivery_person_id
    FROM delivery_orders JOIN starts USING (delivery_person_id)
)
SELECT cohort_month, months_since_start, cohort_size,
       count(DISTINCT delivery_person_id) AS active_partners,
       round(1000 * active_partners / cohort_size) / 10 AS retained_pct,
       round(10 * count(delivery_person_id) / nullif(active_partners, 0)) / 10 AS orders_per_partner
FROM (SELECT *, unnest(generate_series(0, age)) AS months_since_start FROM cohorts)
LEFT JOIN worked USING (cohort_month, months_since_start)
GROUP BY 1, 2, 3
