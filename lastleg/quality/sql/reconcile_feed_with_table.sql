WITH sent AS (${quality/feed_orders}),
fields AS (
    SELECT *
    FROM (
        SELECT COLUMNS(*)::VARCHAR FROM sent
        UNION ALL
        SELECT COLUMNS(*)::VARCHAR FROM delivery_orders
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (order_id))))
),
differences AS (
    SELECT order_id, string_agg(column_name, ',' ORDER BY place) AS names
    FROM (SELECT order_id, column_name FROM (SELECT DISTINCT * FROM fields) GROUP BY ALL HAVING count(*) > 1)
    JOIN (SELECT column_name, row_number() OVER () AS place FROM (${quality/field_rules})) USING (column_name)
    GROUP BY order_id
)
SELECT order_id,
       CASE WHEN kept.order_status IS NULL THEN 'not_stored' WHEN names IS NULL THEN 'same' ELSE 'different' END
           AS outcome,
       names AS differing_columns,
       (if(sent.order_status = 'Delivered', sent.order_value_inr, 0)
        - if(kept.order_status = 'Delivered', kept.order_value_inr, 0))::DOUBLE AS revenue_gap_inr
FROM sent LEFT JOIN delivery_orders AS kept USING (order_id) LEFT JOIN differences USING (order_id)
