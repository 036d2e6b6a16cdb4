-- Every CSV line with its fields, null if its quoting is broken, and its file's header.
WITH split AS (
    SELECT file_id, line_no,
           CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*))*')
                THEN list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                                    lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) END
                                        AS fields
    FROM (
        SELECT file_id, line_no,
               if(line_no = min(line_no) OVER (PARTITION BY file_id) AND starts_with(line_text, chr(65279)),
                  line_text[2:], line_text) AS line_text
        FROM order_csv_lines
    )
)
SELECT *, first_value(fields) OVER w AS header, row_number() OVER w = 1 AS is_header
FROM split
WINDOW w AS (PARTITION BY file_id ORDER BY line_no)
