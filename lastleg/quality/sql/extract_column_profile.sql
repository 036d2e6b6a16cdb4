WITH counts AS (
    SELECT column_name, nullif(trim(raw_value, ' '), '') AS value, count(*) AS n
    FROM order_extract UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS filled_values,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS blank_values, count(value) AS distinct_values,
       max(length(value)) AS max_length, first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_value_count
FROM (${quality/field_rules}) LEFT JOIN counts USING (column_name)
GROUP BY column_name
