SELECT *, festival = calendar_festival AS flag_agrees
FROM (
    SELECT order_id, order_date, festival,
           if(order_date IN (SELECT festival_date FROM festival_calendar), 'Yes', 'No') AS calendar_festival
    FROM delivery_orders
)
