SELECT * EXCLUDE (is_valid)
FROM (${quality/conform_orders})
WHERE is_valid
QUALIFY row_id = min(row_id) OVER (PARTITION BY order_id)
