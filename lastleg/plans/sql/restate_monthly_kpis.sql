WITH versions AS (
    SELECT strftime(order_date, '%Y-%m') AS month, city, is_new, order_status = 'Cancelled' AS is_cancelled,
           if(order_status = 'Delivered', order_value_inr, 0) AS revenue
    FROM (
        SELECT *, false AS is_new FROM delivery_orders
        UNION ALL
        SELECT * EXCLUDE (last_change_id), true FROM (${plans/merge_order_changes})
    )
)
SELECT month, city, count(*) FILTER (NOT is_new) AS orders_before, count(*) FILTER (is_new) AS orders_after,
       count(*) FILTER (is_cancelled AND NOT is_new) AS cancelled_before,
       count(*) FILTER (is_cancelled AND is_new) AS cancelled_after,
       sum(if(is_new, 0, revenue))::DOUBLE AS revenue_before_inr,
       sum(if(is_new, revenue, 0))::DOUBLE AS revenue_after_inr
FROM versions
GROUP BY month, city
HAVING orders_before <> orders_after OR cancelled_before <> cancelled_after OR revenue_before_inr <> revenue_after_inr
