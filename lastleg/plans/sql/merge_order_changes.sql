SELECT *, NULL::BIGINT AS last_change_id FROM delivery_orders ANTI JOIN order_changes USING (order_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, is_deleted), change_id
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND NOT is_deleted
