SELECT appointment_id, slot_id, patient_id, booked_at, count(*) AS duplicate_rows
FROM appointments_raw
GROUP BY appointment_id, slot_id, patient_id, booked_at
HAVING count(*) > 1
ORDER BY duplicate_rows DESC, appointment_id
