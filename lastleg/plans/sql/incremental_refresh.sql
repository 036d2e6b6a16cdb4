WITH current_orders AS (
    SELECT * FROM (${plans/append_new_orders}) ANTI JOIN order_changes USING (order_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, changed_at, is_deleted)
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND NOT is_deleted
), labelled AS (
    SELECT *, unnest(['orders_table', 'kpi_results', 'rca_results', 'report_files', 'dashboard']) AS output,
           unnest([order_date::VARCHAR, city, road_traffic_density, strftime(order_date, '%Y-%m'), city]) AS label
    FROM current_orders
)
SELECT output, label, count(*) AS total_orders,
       round(10000 * count(*) FILTER (order_status = 'Cancelled') / count(*)) / 100 AS cancellation_rate_pct,
       if(output = 'rca_results', NULL, sum(if(order_status = 'Delivered', order_value_inr, 0)))::DOUBLE AS revenue_inr
FROM labelled
WHERE output != 'kpi_results' OR city IN (SELECT city FROM city_dim)
GROUP BY output, label
