SELECT 'clinics' AS table_name, 'clinic_name' AS column_name, CAST(100 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(clinic_name) > 100) AS violations FROM clinics
UNION ALL SELECT 'clinics' AS table_name, 'city' AS column_name, CAST(60 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(city) > 60) AS violations FROM clinics
UNION ALL SELECT 'clinics' AS table_name, 'region' AS column_name, CAST(60 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(region) > 60) AS violations FROM clinics
UNION ALL SELECT 'specialties' AS table_name, 'specialty_name' AS column_name, CAST(60 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(specialty_name) > 60) AS violations FROM specialties
UNION ALL SELECT 'doctors' AS table_name, 'doctor_name' AS column_name, CAST(100 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(doctor_name) > 100) AS violations FROM doctors
UNION ALL SELECT 'doctors' AS table_name, 'employment_type' AS column_name, CAST(30 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(employment_type) > 30) AS violations FROM doctors
UNION ALL SELECT 'patients' AS table_name, 'patient_type' AS column_name, CAST(30 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(patient_type) > 30) AS violations FROM patients
UNION ALL SELECT 'patients' AS table_name, 'age_group' AS column_name, CAST(20 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(age_group) > 20) AS violations FROM patients
UNION ALL SELECT 'patients' AS table_name, 'city' AS column_name, CAST(60 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(city) > 60) AS violations FROM patients
UNION ALL SELECT 'slots' AS table_name, 'weekday_name' AS column_name, CAST(10 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(weekday_name) > 10) AS violations FROM slots
UNION ALL SELECT 'appointments_raw' AS table_name, 'appointment_status' AS column_name, CAST(40 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(appointment_status) > 40) AS violations FROM appointments_raw
UNION ALL SELECT 'appointments_raw' AS table_name, 'cancellation_reason' AS column_name, CAST(100 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(cancellation_reason) > 100) AS violations FROM appointments_raw
UNION ALL SELECT 'appointments_raw' AS table_name, 'payment_status' AS column_name, CAST(40 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(payment_status) > 40) AS violations FROM appointments_raw
UNION ALL SELECT 'appointments_raw' AS table_name, 'source_channel' AS column_name, CAST(40 AS INTEGER) AS max_length, count(*) FILTER (WHERE length(source_channel) > 40) AS violations FROM appointments_raw
