WITH {views},
missed AS (SELECT * FROM clean WHERE appointment_status IN ('no_show', 'late_cancelled')),
pairs AS (
    SELECT m.clinic_id, m.specialty_id, m.patient_id, m.slot_id AS missed_slot, m.appointment_id AS missed_appointment,
           m.booked_at AS missed_booked, m.slot_start AS missed_start, m.slot_date AS missed_on,
           a.slot_id, a.appointment_id, a.booked_at, a.slot_start, a.slot_date AS attended_on, a.expected_fee
    FROM clean a
    JOIN missed m ON m.patient_id = a.patient_id AND m.specialty_id = a.specialty_id
                 AND m.slot_start < a.booked_at AND m.slot_start < a.slot_start
    WHERE a.is_attended = 1
),
last_missed AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY slot_id, appointment_id, patient_id, booked_at
                               ORDER BY missed_start DESC, missed_slot DESC, missed_appointment DESC, missed_booked DESC NULLS LAST) = 1
),
made_up AS (
    SELECT * FROM last_missed
    QUALIFY row_number() OVER (PARTITION BY missed_slot, missed_appointment, patient_id, missed_booked
                               ORDER BY slot_start, slot_id, appointment_id, booked_at) = 1
),
recovered AS (
    SELECT clinic_id, specialty_id, count(*) AS visits, sum(expected_fee) AS fees, sum(attended_on - missed_on) AS days
    FROM made_up GROUP BY ALL
),
lost AS (
    SELECT clinic_id, clinic_name, specialty_id, specialty_name, count(*) AS visits, sum(revenue_lost) AS fees
    FROM missed GROUP BY ALL
)
SELECT l.clinic_id, l.clinic_name, l.specialty_id, l.specialty_name, l.visits AS missed_visits,
       coalesce(r.visits, 0) AS recovered_visits,
       CAST(CAST((2 * coalesce(r.visits, 0) * 10000 + l.visits) // (2 * l.visits) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS recovery_rate,
       CAST(l.fees AS DECIMAL(18,2)) AS revenue_lost, CAST(coalesce(r.fees, 0) AS DECIMAL(18,2)) AS revenue_recovered,
       CAST(CAST((2 * r.days * 10 + r.visits) // (2 * r.visits) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) AS avg_days_to_recovery
FROM lost l
LEFT JOIN recovered r ON r.clinic_id = l.clinic_id AND r.specialty_id = l.specialty_id
