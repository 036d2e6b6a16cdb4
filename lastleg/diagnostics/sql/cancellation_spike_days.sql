WITH days AS (SELECT city, order_date, count(*) AS n, sum(cancelled) AS c FROM (${reports/order_facts}) GROUP BY ALL)
SELECT this.city, this.order_date, this.n AS total_orders,
       round(10000 * this.c / this.n) / 100 AS cancellation_rate_pct,
       coalesce(sum(past.n), 0)::BIGINT AS baseline_orders,
       round(10000 * sum(past.c) / sum(past.n)) / 100 AS baseline_rate_pct,
       this.n >= 20 AND baseline_orders >= 20 AND this.c > 0 AND this.c * sum(past.n) >= 2 * sum(past.c) * this.n
           AS is_spike
FROM days AS this
LEFT JOIN days AS past ON past.city = this.city AND past.order_date BETWEEN this.order_date - 28 AND this.order_date - 1
GROUP BY this.city, this.order_date, this.n, this.c
