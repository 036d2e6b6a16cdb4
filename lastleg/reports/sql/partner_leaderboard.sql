SELECT delivery_person_id, avg_rating, delivered_orders, avg_delivery_time_min, revenue_handled_inr
FROM (${reports/partner_scorecards})
WHERE delivered_orders >= 15
ORDER BY delivered_orders DESC, delivery_person_id
LIMIT 10
