SELECT count(*) FILTER (WHERE appointment_status IS NULL OR trim(appointment_status, ' ') = '') AS missing_status,
       count(*) FILTER (WHERE cancellation_reason IS NULL OR trim(cancellation_reason, ' ') = '') AS missing_cancellation_reason,
       count(*) FILTER (WHERE payment_status IS NULL OR trim(payment_status, ' ') = '') AS missing_payment_status,
       count(*) FILTER (WHERE expected_fee IS NULL) AS missing_expected_fee,
       count(*) FILTER (WHERE source_channel IS NULL OR trim(source_channel, ' ') = '') AS missing_source_channel
FROM appointments_raw
