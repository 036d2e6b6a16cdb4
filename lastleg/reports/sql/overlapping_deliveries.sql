WITH trips AS (${reports/trips})
SELECT this.order_id, this.delivery_person_id, this.multiple_deliveries::BIGINT AS multiple_deliveries,
       count(*) - 1 AS overlapping_trips, count(*) - 1 > this.multiple_deliveries AS under_reported
FROM trips AS this
JOIN trips AS other
  ON other.delivery_person_id = this.delivery_person_id
 AND other.placed_at < this.arrived_at AND other.arrived_at > this.placed_at
GROUP BY this.order_id, this.delivery_person_id, this.multiple_deliveries
