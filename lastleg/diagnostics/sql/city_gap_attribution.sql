WITH used AS (
    SELECT city, road_traffic_density AS t, weather_conditions AS w, festival AS f, multiple_deliveries AS m,
           unnest(['cancellation_rate_pct', 'delivery_time_min']) AS measure,
           unnest([100 * cancelled, minutes]) AS amount
    FROM (${reports/order_facts})
), compared AS (
    SELECT *, avg(amount) OVER (PARTITION BY measure, known, if(known & 1 > 0, t, NULL), if(known & 2 > 0, w, NULL),
                                             if(known & 4 > 0, f, NULL), if(known & 8 > 0, m, NULL)) AS peer_mean
    FROM (SELECT *, unnest(range(16)) AS known FROM used WHERE amount IS NOT NULL)
), expectations AS (
    SELECT city, measure, known, count(*) AS orders, avg(amount) AS actual, fsum(peer_mean) / count(*) AS expected
    FROM compared
    GROUP BY ALL
), steps AS (
    SELECT city, measure, b.known - a.known AS added,
           [6, 2, 2, 6][bit_count(a.known) + 1] * (b.expected - a.expected) / 24 AS effect
    FROM expectations a JOIN expectations b USING (city, measure)
    WHERE b.known > a.known AND bit_count(xor(a.known, b.known)) = 1
)
SELECT city, measure, blind.orders AS used_orders, blind.actual AS city_value, blind.expected AS network_value,
       sum(effect) FILTER (added = 1) AS traffic_effect, sum(effect) FILTER (added = 2) AS weather_effect,
       sum(effect) FILTER (added = 4) AS festival_effect, sum(effect) FILTER (added = 8) AS load_effect,
       informed.actual - informed.expected AS unexplained
FROM steps JOIN expectations blind USING (city, measure) JOIN expectations informed USING (city, measure)
WHERE blind.known = 0 AND informed.known = 15
GROUP BY ALL
