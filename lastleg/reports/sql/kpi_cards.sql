SELECT unnest([1, 2, 3, 4])::BIGINT AS position,
       unnest(['Total Orders', 'Revenue (INR)', 'Cancellation Rate', 'Avg Delivery Time (min)']) AS label,
       unnest([total_orders, revenue_inr, cancellation_rate_pct, avg_delivery_time_min]) AS value,
       unnest([total_orders::VARCHAR, format('{:,}', round(revenue_inr)::BIGINT),
               format('{:.2f}%', cancellation_rate_pct), format('{:.1f}', avg_delivery_time_min)]) AS display
FROM (${reports/headline_kpis})
ORDER BY position
