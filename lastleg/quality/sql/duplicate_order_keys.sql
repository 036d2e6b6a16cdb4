WITH versions AS (
    SELECT trim(order_id, ' ') AS id, * EXCLUDE (row_id, order_id), count(*) AS n, min(row_id) AS low,
           max(row_id) AS high
    FROM order_extract
    GROUP BY ALL
)
SELECT id AS order_id, sum(n)::BIGINT AS occurrences, count(*) AS distinct_versions, min(low) AS first_row_id,
       max(high) AS last_row_id
FROM versions
WHERE id <> ''
GROUP BY id
HAVING occurrences > 1
