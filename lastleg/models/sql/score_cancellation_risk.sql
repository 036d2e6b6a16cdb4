SELECT order_id, risk::DOUBLE AS cancellation_risk FROM (${models/scored_orders})
