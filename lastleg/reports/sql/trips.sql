SELECT *, placed_at + to_seconds((60 * minutes)::BIGINT) AS arrived_at
FROM (${reports/order_facts})
WHERE minutes > 0 AND placed_at IS NOT NULL
