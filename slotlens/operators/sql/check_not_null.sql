SELECT 'clinics' AS table_name, 'clinic_id' AS column_name, count(*) FILTER (WHERE clinic_id IS NULL) AS violations FROM clinics
UNION ALL SELECT 'clinics' AS table_name, 'clinic_name' AS column_name, count(*) FILTER (WHERE clinic_name IS NULL) AS violations FROM clinics
UNION ALL SELECT 'clinics' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS violations FROM clinics
UNION ALL SELECT 'clinics' AS table_name, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS violations FROM clinics
UNION ALL SELECT 'clinics' AS table_name, 'opening_date' AS column_name, count(*) FILTER (WHERE opening_date IS NULL) AS violations FROM clinics
UNION ALL SELECT 'specialties' AS table_name, 'specialty_id' AS column_name, count(*) FILTER (WHERE specialty_id IS NULL) AS violations FROM specialties
UNION ALL SELECT 'specialties' AS table_name, 'specialty_name' AS column_name, count(*) FILTER (WHERE specialty_name IS NULL) AS violations FROM specialties
UNION ALL SELECT 'specialties' AS table_name, 'standard_fee' AS column_name, count(*) FILTER (WHERE standard_fee IS NULL) AS violations FROM specialties
UNION ALL SELECT 'specialties' AS table_name, 'visit_duration_min' AS column_name, count(*) FILTER (WHERE visit_duration_min IS NULL) AS violations FROM specialties
UNION ALL SELECT 'doctors' AS table_name, 'doctor_id' AS column_name, count(*) FILTER (WHERE doctor_id IS NULL) AS violations FROM doctors
UNION ALL SELECT 'doctors' AS table_name, 'doctor_name' AS column_name, count(*) FILTER (WHERE doctor_name IS NULL) AS violations FROM doctors
UNION ALL SELECT 'doctors' AS table_name, 'clinic_id' AS column_name, count(*) FILTER (WHERE clinic_id IS NULL) AS violations FROM doctors
UNION ALL SELECT 'doctors' AS table_name, 'specialty_id' AS column_name, count(*) FILTER (WHERE specialty_id IS NULL) AS violations FROM doctors
UNION ALL SELECT 'doctors' AS table_name, 'employment_type' AS column_name, count(*) FILTER (WHERE employment_type IS NULL) AS violations FROM doctors
UNION ALL SELECT 'doctors' AS table_name, 'active_from' AS column_name, count(*) FILTER (WHERE active_from IS NULL) AS violations FROM doctors
UNION ALL SELECT 'patients' AS table_name, 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL) AS violations FROM patients
UNION ALL SELECT 'patients' AS table_name, 'patient_type' AS column_name, count(*) FILTER (WHERE patient_type IS NULL) AS violations FROM patients
UNION ALL SELECT 'patients' AS table_name, 'registration_date' AS column_name, count(*) FILTER (WHERE registration_date IS NULL) AS violations FROM patients
UNION ALL SELECT 'patients' AS table_name, 'age_group' AS column_name, count(*) FILTER (WHERE age_group IS NULL) AS violations FROM patients
UNION ALL SELECT 'patients' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS violations FROM patients
UNION ALL SELECT 'slots' AS table_name, 'slot_id' AS column_name, count(*) FILTER (WHERE slot_id IS NULL) AS violations FROM slots
UNION ALL SELECT 'slots' AS table_name, 'doctor_id' AS column_name, count(*) FILTER (WHERE doctor_id IS NULL) AS violations FROM slots
UNION ALL SELECT 'slots' AS table_name, 'clinic_id' AS column_name, count(*) FILTER (WHERE clinic_id IS NULL) AS violations FROM slots
UNION ALL SELECT 'slots' AS table_name, 'specialty_id' AS column_name, count(*) FILTER (WHERE specialty_id IS NULL) AS violations FROM slots
UNION ALL SELECT 'slots' AS table_name, 'slot_start' AS column_name, count(*) FILTER (WHERE slot_start IS NULL) AS violations FROM slots
UNION ALL SELECT 'slots' AS table_name, 'slot_end' AS column_name, count(*) FILTER (WHERE slot_end IS NULL) AS violations FROM slots
UNION ALL SELECT 'slots' AS table_name, 'slot_date' AS column_name, count(*) FILTER (WHERE slot_date IS NULL) AS violations FROM slots
UNION ALL SELECT 'slots' AS table_name, 'slot_hour' AS column_name, count(*) FILTER (WHERE slot_hour IS NULL) AS violations FROM slots
UNION ALL SELECT 'slots' AS table_name, 'weekday_name' AS column_name, count(*) FILTER (WHERE weekday_name IS NULL) AS violations FROM slots
UNION ALL SELECT 'slots' AS table_name, 'is_available' AS column_name, count(*) FILTER (WHERE is_available IS NULL) AS violations FROM slots
UNION ALL SELECT 'appointments_raw' AS table_name, 'appointment_id' AS column_name, count(*) FILTER (WHERE appointment_id IS NULL) AS violations FROM appointments_raw
UNION ALL SELECT 'appointments_raw' AS table_name, 'slot_id' AS column_name, count(*) FILTER (WHERE slot_id IS NULL) AS violations FROM appointments_raw
UNION ALL SELECT 'appointments_raw' AS table_name, 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL) AS violations FROM appointments_raw
UNION ALL SELECT 'appointments_raw' AS table_name, 'booked_at' AS column_name, count(*) FILTER (WHERE booked_at IS NULL) AS violations FROM appointments_raw
