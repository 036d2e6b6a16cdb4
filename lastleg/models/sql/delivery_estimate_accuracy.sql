SELECT city, count(*) AS compared_orders, round(100 * sum(minutes - estimate) / count(*)) / 100 AS mean_error_min,
       round(100 * sum(abs(minutes - estimate)) / count(*)) / 100 AS mean_abs_error_min,
       round(10000 * count(*) FILTER (minutes > estimate) / count(*)) / 100 AS slower_pct
FROM (${models/scored_orders})
WHERE minutes IS NOT NULL AND estimate IS NOT NULL
GROUP BY city
