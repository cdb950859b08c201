SELECT count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM slots s WHERE s.slot_id = a.slot_id)) AS appointments_without_slot,
       count(*) FILTER (WHERE a.patient_id IS NULL
                        OR NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = a.patient_id)) AS appointments_without_patient
FROM appointments_raw a
