-- The well-formed lines, numbered in order of arrival.
SELECT row_number() OVER (ORDER BY file_id, line_no) AS row_id, * EXCLUDE (well_formed)
FROM (${quality/parse_order_files})
WHERE well_formed
