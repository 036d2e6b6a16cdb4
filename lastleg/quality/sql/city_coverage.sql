WITH cities AS (
    SELECT city, count(order_id) AS n, coalesce(sum(revenue), 0) AS earned, count(region) > 0 AS is_listed
    FROM (${reports/order_facts}) FULL JOIN city_dim USING (city)
    GROUP BY ALL
)
SELECT city, CASE WHEN NOT is_listed THEN 'not_in_lookup' WHEN n = 0 THEN 'no_orders' ELSE 'matched' END AS coverage,
       n AS total_orders, earned::DOUBLE AS revenue_inr,
       (SELECT min(listed.city)
        FROM city_dim AS listed
        WHERE NOT is_listed
          AND translate(trim(listed.city, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(trim(cities.city, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
                AS likely_city
FROM cities
