WITH days AS (
    SELECT CAST(d AS DATE) AS slot_date, isodow(d) - 1 AS weekday
    FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)
),
hours AS (SELECT unnest([8, 9, 10, 11, 13, 14, 15, 16]) AS slot_hour),
roster AS (
    SELECT d.doctor_id, d.clinic_id, d.specialty_id, sp.visit_duration_min,
           unnest(list_distinct([(d.doctor_id + 0) % 5, (d.doctor_id + 2) % 5]
                  || CASE WHEN d.employment_type = 'full_time' THEN [(d.doctor_id + 4) % 5] ELSE [] END)) AS weekday
    FROM doctors d JOIN specialties sp ON sp.specialty_id = d.specialty_id
)
SELECT r.doctor_id,
       CAST(days.slot_date AS TIMESTAMP) + to_hours(h.slot_hour) AS slot_start,
       CAST(days.slot_date AS TIMESTAMP) + to_hours(h.slot_hour) + to_minutes(r.visit_duration_min) AS slot_end,
       r.clinic_id, r.specialty_id, days.slot_date, CAST(h.slot_hour AS TINYINT) AS slot_hour,
       strftime(days.slot_date, '%A') AS weekday_name
FROM roster r
JOIN days ON days.weekday = r.weekday AND days.weekday < 5
CROSS JOIN hours h
