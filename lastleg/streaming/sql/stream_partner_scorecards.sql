SELECT * EXCLUDE (place), if(delivered_orders >= 15 AND place <= 10, place, NULL) AS leaderboard_position
FROM (
    SELECT *, row_number() OVER (ORDER BY delivered_orders DESC, delivery_person_id) AS place
    FROM (${reports/partner_scorecards})
)
