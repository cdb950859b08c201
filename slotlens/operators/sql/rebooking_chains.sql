WITH RECURSIVE {views},
missed AS (SELECT * FROM clean WHERE appointment_status IN ('no_show', 'late_cancelled')),
following AS (
    -- The next booking of each missed visit.
    SELECT m.appointment_id AS from_appointment, m.slot_id AS from_slot, m.patient_id, m.booked_at AS from_booked,
           b.appointment_id, b.slot_id, b.booked_at, b.slot_date, b.appointment_status,
           row_number() OVER (PARTITION BY m.appointment_id, m.slot_id, m.patient_id, m.booked_at
                              ORDER BY b.booked_at, b.slot_start, b.appointment_id, b.slot_id) AS nth
    FROM missed m
    JOIN clean b ON b.patient_id = m.patient_id AND b.specialty_id = m.specialty_id
                AND b.booked_at > m.slot_start AND b.slot_start > m.slot_start
),
links AS (SELECT * FROM following WHERE nth = 1),
chains AS (
    SELECT appointment_id, slot_id, patient_id, booked_at, slot_date AS missed_on, 0 AS further_misses, 0 AS steps,
           appointment_id AS last_appointment_id, slot_id AS last_slot_id, booked_at AS last_booked, slot_date AS last_date,
           appointment_status AS last_status
    FROM missed
    UNION ALL
    SELECT c.appointment_id, c.slot_id, c.patient_id, c.booked_at, c.missed_on,
           c.further_misses + CAST(l.appointment_status IN ('no_show', 'late_cancelled') AS INTEGER), c.steps + 1,
           l.appointment_id, l.slot_id, l.booked_at, l.slot_date, l.appointment_status
    FROM chains c
    JOIN links l ON l.from_appointment = c.last_appointment_id AND l.from_slot = c.last_slot_id
                AND l.patient_id = c.patient_id AND l.from_booked IS NOT DISTINCT FROM c.last_booked
)
SELECT appointment_id, slot_id, patient_id, booked_at, CAST(further_misses AS BIGINT) AS further_misses, last_appointment_id, last_slot_id,
       CASE WHEN last_status IN ('no_show', 'late_cancelled') THEN 'not_rebooked' ELSE last_status END AS outcome,
       CAST(last_date - missed_on AS INTEGER) AS days_to_outcome
FROM chains
QUALIFY row_number() OVER (PARTITION BY appointment_id, slot_id, patient_id, booked_at ORDER BY steps DESC) = 1
