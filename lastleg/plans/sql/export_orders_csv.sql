SELECT row_number() OVER (ORDER BY order_date, order_time, order_id) AS position,
       if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*))
FROM delivery_orders
