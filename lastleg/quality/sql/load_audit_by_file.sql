WITH records AS (${quality/well_formed_records}),
order_extract AS (SELECT * EXCLUDE (file_id, line_no) FROM records),
judged AS (
    SELECT file_id, line_no, is_valid, typed.order_value_inr AS amount,
           is_valid AND row_id = min(row_id) OVER (PARTITION BY typed.order_id, is_valid) AS is_loaded
    FROM (${quality/conform_orders}) AS typed JOIN records USING (row_id)
)
SELECT file_id, count(*) - 1 AS data_lines, count(*) - 1 - count(is_valid) AS malformed_lines,
       count(*) FILTER (NOT is_valid) AS invalid_records,
       count(*) FILTER (is_valid AND NOT is_loaded) AS duplicate_records,
       count(*) FILTER (is_loaded) AS loaded_records,
       coalesce(sum(amount) FILTER (is_loaded), 0)::DOUBLE AS loaded_value_inr,
       20 - len(list_intersect(coalesce(header, []), (SELECT list(column_name) FROM (${quality/field_rules}))))
           AS missing_columns
FROM (${quality/split_lines}) LEFT JOIN judged USING (file_id, line_no)
GROUP BY file_id, header
