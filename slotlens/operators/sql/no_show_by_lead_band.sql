WITH {views},
banded AS (
    SELECT CASE WHEN booking_lead_days IS NULL THEN 'unknown'
                WHEN booking_lead_days < 0 THEN 'after_visit'
                WHEN booking_lead_days < 1 THEN 'same_day'
                WHEN booking_lead_days < 8 THEN '1_7_days'
                WHEN booking_lead_days < 15 THEN '8_14_days'
                WHEN booking_lead_days < 22 THEN '15_21_days'
                WHEN booking_lead_days < 43 THEN '22_42_days'
                ELSE 'over_42_days' END AS lead_band,
           is_no_show, revenue_lost
    FROM clean
),
g AS (
    SELECT lead_band, count(*) AS appointments, CAST(sum(is_no_show) AS BIGINT) AS no_show_appointments,
           CAST(round(sum(revenue_lost), 2) AS DECIMAL(18,2)) AS revenue_leakage
    FROM banded GROUP BY lead_band
)
SELECT lead_band, appointments, no_show_appointments,
       CAST(CAST((2 * no_show_appointments * 10000 + appointments) // (2 * appointments) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS no_show_rate,
       revenue_leakage
FROM g
