WITH reasons AS (
    SELECT nullif(cancellation_reason, '') AS reason, count(*) AS n
    FROM (${reports/order_facts})
    WHERE cancelled = 1
    GROUP BY ALL
)
SELECT reason AS cancellation_reason, n AS occurrences,
       round(1000 * n / (SELECT sum(n) FROM reasons)) / 10 AS pct_of_cancellations,
       round(1000 * (SELECT sum(n) FROM reasons WHERE n >= this.n) / (SELECT sum(n) FROM reasons)) / 10
           AS cumulative_pct
FROM reasons AS this
ORDER BY n DESC, reason NULLS FIRST
