WITH {views},
visits AS (
    SELECT DISTINCT patient_id, slot_id, clinic_id, doctor_id, slot_start, slot_end FROM clean WHERE is_cancelled = 0
)
SELECT v.*, count(*) AS overlapping_visits
FROM visits v
JOIN visits o ON o.patient_id = v.patient_id AND o.slot_id <> v.slot_id AND o.slot_start < v.slot_end AND v.slot_start < o.slot_end
GROUP BY ALL
