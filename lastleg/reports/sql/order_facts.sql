-- Every order with the derived values that most statements need.
SELECT *,
       strftime(order_date, '%Y-%m') AS month,
       CASE WHEN regexp_full_match(order_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN order_date + try_cast(order_time AS TIME) END AS placed_at,
       hour(placed_at) AS order_hour,
       (order_status = 'Delivered')::INT AS delivered,
       (order_status = 'Cancelled')::INT AS cancelled,
       if(order_status = 'Delivered', order_value_inr, 0) AS revenue,
       if(order_status = 'Delivered', delivery_time_min, NULL) AS minutes
FROM delivery_orders
