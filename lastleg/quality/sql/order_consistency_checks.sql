WITH checks AS (
    SELECT order_id, unnest([
        CASE WHEN delivered = 1 AND delivery_time_min IS NULL THEN 'delivered_without_time' END,
        CASE WHEN delivered = 1 AND cancellation_reason <> '' THEN 'delivered_with_reason' END,
        CASE WHEN cancelled = 1 AND delivery_time_min IS NOT NULL THEN 'cancelled_with_time' END,
        CASE WHEN cancelled = 1 AND nullif(cancellation_reason, '') IS NULL THEN 'cancelled_without_reason' END,
        CASE WHEN placed_at IS NULL THEN 'invalid_order_time' END,
        CASE WHEN code = '' OR delivery_person_id <> upper(left(city, 3)) || code THEN 'partner_code_mismatch' END
    ]) AS check_name
    FROM (SELECT *, regexp_extract(delivery_person_id, 'RES[0-9]{2,}DEL[0-9]{2,}$') AS code
        FROM (${reports/order_facts}))
)
SELECT * FROM checks WHERE check_name IS NOT NULL
