SELECT order_id, estimate::DOUBLE AS estimated_time_min FROM (${models/scored_orders})
