WITH reasons AS (
    SELECT cancellation_reason, count(*) AS n, sum(count(*)) OVER () AS total
    FROM (${reports/order_facts})
    WHERE cancelled = 1 AND cancellation_reason <> ''
    GROUP BY cancellation_reason
)
SELECT row_number() OVER ranked AS position, cancellation_reason, n AS occurrences,
       round(1000 * n / total) / 10 AS pct_of_cancellations,
       sum(round(1000 * n / total)) OVER ranked / 10 AS cumulative_pct,
       round(1000 * sum(n) OVER ranked / total) / 10 AS cumulative_exact_pct
FROM reasons
WINDOW ranked AS (ORDER BY n DESC, cancellation_reason)
ORDER BY position
