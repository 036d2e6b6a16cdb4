WITH months AS (
    SELECT city, month, row_number() OVER (PARTITION BY city ORDER BY month) AS step, count(*) AS n,
           sum(delivered) AS d, (100 * sum(revenue))::HUGEINT AS paise
    FROM (${reports/order_facts})
    GROUP BY city, month
),
bridge AS (
    SELECT this.city, this.month, past.paise AS opening, round(past.paise * this.n / past.n) AS with_volume,
           if(past.d = 0, this.paise, round(past.paise * this.d / past.d)) AS with_share, this.paise AS closing
    FROM months AS this JOIN months AS past ON past.city = this.city AND past.step = this.step - 1
)
SELECT city, month, (closing - opening) / 100 AS revenue_change_inr, (with_volume - opening) / 100 AS volume_effect_inr,
       (with_share - with_volume) / 100 AS fulfilment_effect_inr, (closing - with_share) / 100 AS order_value_effect_inr
FROM bridge
