WITH {views},
m AS (SELECT * FROM measures WHERE grain = 'month'),
l AS (
    SELECT month_start, total_appointments, no_show_rate, revenue_leakage,
           lag(no_show_rate) OVER (ORDER BY month_start) AS prior_month_no_show_rate,
           lag(revenue_leakage) OVER (ORDER BY month_start) AS prior_month_revenue_leakage,
           lag(CAST(revenue_leakage * 100 AS HUGEINT)) OVER (ORDER BY month_start) AS prior_cents
    FROM m
)
SELECT month_start, total_appointments, no_show_rate, revenue_leakage, prior_month_no_show_rate,
       CAST(no_show_rate - prior_month_no_show_rate AS DECIMAL(10,4)) AS no_show_rate_point_change,
       prior_month_revenue_leakage,
       CASE WHEN prior_cents <> 0 AND revenue_leakage IS NOT NULL THEN
           CAST(CAST(sign(CAST(revenue_leakage * 100 AS HUGEINT) - prior_cents) * sign(prior_cents)
                * ((2 * abs(CAST(revenue_leakage * 100 AS HUGEINT) - prior_cents) * 10000 + abs(prior_cents))
                   // (2 * abs(prior_cents))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4))
       END AS revenue_leakage_mom_change
FROM l ORDER BY month_start
