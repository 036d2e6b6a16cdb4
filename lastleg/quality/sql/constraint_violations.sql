SELECT row_id, order_id, column_name, rule, raw_value
FROM (${quality/judged_fields}) JOIN order_extract USING (row_id)
WHERE rule IS NOT NULL
