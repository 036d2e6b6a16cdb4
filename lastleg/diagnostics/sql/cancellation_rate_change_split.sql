WITH cells AS (
    SELECT month, dimension, segment_value, 100 * sum(cancelled) / count(*) AS rate,
           count(*) / sum(count(*)) OVER (PARTITION BY month, dimension) AS share
    FROM (${reports/order_segments})
    GROUP BY month, dimension, segment_value
),
pairs AS (
    SELECT month AS later, lag(month) OVER (ORDER BY month) AS earlier
    FROM (SELECT DISTINCT month FROM cells)
    QUALIFY earlier IS NOT NULL
),
present AS (SELECT * FROM pairs JOIN cells ON month = later),
past AS (SELECT * FROM pairs JOIN cells ON month = earlier)
SELECT coalesce(present.later, past.later) AS month, coalesce(present.dimension, past.dimension) AS dimension,
       coalesce(present.segment_value, past.segment_value) AS segment_value,
       (coalesce(present.share, 0) - coalesce(past.share, 0)) * coalesce(past.rate, present.rate) AS mix_effect_pts,
       coalesce(present.share * (present.rate - past.rate), 0) AS rate_effect_pts
FROM present
FULL JOIN past
  ON past.later = present.later AND past.dimension = present.dimension
 AND past.segment_value IS NOT DISTINCT FROM present.segment_value
