SELECT facts.* EXCLUDE (month, placed_at, order_hour, delivered, cancelled, revenue, minutes),
       region, cancelled = 1 AS is_cancelled, month, order_hour
FROM (${reports/order_facts}) AS facts LEFT JOIN city_dim USING (city)
