WITH {views},
g AS (
    SELECT patient_type, CASE WHEN booking_lead_days > 21 THEN 1 ELSE 0 END AS is_long_lead,
           count(*) AS appointments, CAST(sum(is_no_show) AS BIGINT) AS no_show_appointments
    FROM clean GROUP BY ALL
)
SELECT patient_type, is_long_lead, appointments, no_show_appointments,
       CAST(CAST((2 * no_show_appointments * 10000 + appointments) // (2 * appointments) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS no_show_rate
FROM g
