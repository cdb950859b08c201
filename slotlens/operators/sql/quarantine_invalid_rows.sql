WITH flagged AS (
    SELECT a.*,
           list_filter([
               CASE WHEN a.appointment_id IS NULL THEN 'null:appointment_id' END,
               CASE WHEN a.slot_id IS NULL THEN 'null:slot_id' END,
               CASE WHEN a.patient_id IS NULL THEN 'null:patient_id' END,
               CASE WHEN a.booked_at IS NULL THEN 'null:booked_at' END,
               CASE WHEN a.slot_id IS NOT NULL AND a.slot_id NOT IN (SELECT slot_id FROM slots WHERE slot_id IS NOT NULL) THEN 'orphan:slot_id' END,
               CASE WHEN a.patient_id IS NOT NULL AND a.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) THEN 'orphan:patient_id' END,
               CASE WHEN length(a.appointment_status) > 40 THEN 'too_long:appointment_status' END,
               CASE WHEN length(a.cancellation_reason) > 100 THEN 'too_long:cancellation_reason' END,
               CASE WHEN length(a.payment_status) > 40 THEN 'too_long:payment_status' END,
               CASE WHEN length(a.source_channel) > 40 THEN 'too_long:source_channel' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM appointments_raw a
)
SELECT appointment_id, slot_id, patient_id, booked_at, appointment_status, cancellation_reason,
       payment_status, expected_fee, source_channel, unnest(reasons) AS reason
FROM flagged
WHERE len(reasons) > 0
