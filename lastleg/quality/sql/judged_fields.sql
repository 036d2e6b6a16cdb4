-- Every field of the extract with its converted value as text, or the rule it breaks.
WITH fields AS (
    SELECT *, nullif(trim(raw_value, ' '), '') AS text,
           CASE WHEN regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?') THEN text END AS numeral,
           CASE places WHEN 0 THEN try_cast(numeral AS DECIMAL(30, 0)) WHEN 1 THEN try_cast(numeral AS DECIMAL(30, 1))
                       ELSE try_cast(numeral AS DECIMAL(30, 2)) END AS amount
    FROM order_extract UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    JOIN (${quality/field_rules}) USING (column_name)
),
converted AS (
    SELECT *, list_filter(listed, lambda entry: strlen(text) = length(text) AND lower(entry) = lower(text))[1]
               AS spelling,
           CASE kind
               WHEN 'count' THEN if(amount BETWEEN 0 AND maximum, amount::VARCHAR, NULL)
               WHEN 'number' THEN if(abs(amount) <= maximum, amount::VARCHAR, NULL)
               WHEN 'date' THEN
                   if(regexp_full_match(text, '[1-9]\d{3}-\d\d-\d\d'), try_cast(text AS DATE)::VARCHAR, NULL)
               WHEN 'time' THEN
                   if(regexp_full_match(text, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d'), lpad(text, 8, '0'), NULL)
               WHEN 'enum' THEN spelling
               ELSE coalesce(spelling, if(length(text) <= maximum, text, NULL))
           END AS value
    FROM fields
)
SELECT row_id, column_name, raw_value, value,
       CASE WHEN value IS NOT NULL THEN NULL
            WHEN text IS NULL THEN if(required, 'not_null', NULL)
            WHEN kind = 'enum' THEN 'enum'
            WHEN kind = 'text' THEN 'length'
            WHEN kind IN ('count', 'number') AND numeral IS NOT NULL THEN 'range'
            ELSE 'type' END AS rule
FROM converted
