WITH trips AS (${reports/trips}),
loads AS (
    SELECT this.city, this.order_date, this.order_id, this.placed_at, count(*) AS in_flight
    FROM trips AS this
    JOIN trips AS other
      ON other.city = this.city AND other.placed_at <= this.placed_at AND other.arrived_at > this.placed_at
    GROUP BY ALL
)
SELECT city, order_date, count(*) AS trips, max(in_flight) AS peak_in_flight,
       first(placed_at ORDER BY in_flight DESC, placed_at) AS peak_at
FROM loads
GROUP BY ALL
