WITH {views},
known AS (
    SELECT b.appointment_id, b.slot_id, b.patient_id, b.booked_at, count(p.slot_id) AS visits,
           count(*) FILTER (p.is_no_show = 1) AS no_shows, max(p.slot_date) FILTER (p.is_attended = 1) AS attended
    FROM clean b
    LEFT JOIN clean p ON p.patient_id = b.patient_id AND p.booked_at < b.booked_at AND p.slot_start < b.booked_at
    GROUP BY ALL
)
SELECT appointment_id, slot_id, patient_id, booked_at, visits AS prior_appointments, no_shows AS prior_no_shows,
       CASE WHEN visits > 0 THEN CAST(CAST((2 * no_shows * 10000 + visits) // (2 * visits) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS prior_no_show_rate,
       CAST(CAST(booked_at AS DATE) - attended AS INTEGER) AS days_since_last_attended
FROM known
