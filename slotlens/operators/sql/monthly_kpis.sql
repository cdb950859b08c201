WITH {views},
m AS (SELECT * FROM measures WHERE grain = 'month'),
lagged AS (
    SELECT m.*, lag(CAST(revenue_leakage * 100 AS HUGEINT)) OVER (ORDER BY month_start) AS prior_cents
    FROM m
)
SELECT month_start, total_slots, available_slots, booked_slots, unused_slots, total_appointments,
       attended_appointments, no_show_appointments, cancelled_appointments,
       late_cancelled_appointments, no_show_rate, cancellation_rate, late_cancellation_rate,
       utilization_rate, avg_wait_time_days, avg_booking_lead_days, revenue_leakage,
       CASE WHEN prior_cents <> 0 AND revenue_leakage IS NOT NULL THEN
           CAST(CAST(sign(CAST(revenue_leakage * 100 AS HUGEINT) - prior_cents) * sign(prior_cents)
                * ((2 * abs(CAST(revenue_leakage * 100 AS HUGEINT) - prior_cents) * 10000 + abs(prior_cents))
                   // (2 * abs(prior_cents))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4))
       END AS revenue_leakage_mom_change
FROM lagged
ORDER BY month_start
