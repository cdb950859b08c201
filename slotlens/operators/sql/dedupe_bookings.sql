WITH {views}
SELECT appointment_id, slot_id, patient_id, booked_at, appointment_status, cancellation_reason,
       payment_status, expected_fee, source_channel
FROM ranked WHERE rn = 1
