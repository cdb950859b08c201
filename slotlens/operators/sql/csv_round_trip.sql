SELECT appointment_id, slot_id, patient_id, booked_at,
       nullif(appointment_status, '') AS appointment_status,
       nullif(cancellation_reason, '') AS cancellation_reason,
       nullif(payment_status, '') AS payment_status,
       expected_fee,
       nullif(source_channel, '') AS source_channel
FROM appointments_raw
