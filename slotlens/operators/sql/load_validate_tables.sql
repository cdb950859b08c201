SELECT 'clinics' AS table_name, 'not_null' AS "check", 'clinic_id' AS subject, count(*) FILTER (WHERE clinic_id IS NULL) AS violations FROM clinics
UNION ALL SELECT 'clinics' AS table_name, 'not_null' AS "check", 'clinic_name' AS subject, count(*) FILTER (WHERE clinic_name IS NULL) AS violations FROM clinics
UNION ALL SELECT 'clinics' AS table_name, 'not_null' AS "check", 'city' AS subject, count(*) FILTER (WHERE city IS NULL) AS violations FROM clinics
UNION ALL SELECT 'clinics' AS table_name, 'not_null' AS "check", 'region' AS subject, count(*) FILTER (WHERE region IS NULL) AS violations FROM clinics
UNION ALL SELECT 'clinics' AS table_name, 'not_null' AS "check", 'opening_date' AS subject, count(*) FILTER (WHERE opening_date IS NULL) AS violations FROM clinics
UNION ALL SELECT 'specialties' AS table_name, 'not_null' AS "check", 'specialty_id' AS subject, count(*) FILTER (WHERE specialty_id IS NULL) AS violations FROM specialties
UNION ALL SELECT 'specialties' AS table_name, 'not_null' AS "check", 'specialty_name' AS subject, count(*) FILTER (WHERE specialty_name IS NULL) AS violations FROM specialties
UNION ALL SELECT 'specialties' AS table_name, 'not_null' AS "check", 'standard_fee' AS subject, count(*) FILTER (WHERE standard_fee IS NULL) AS violations FROM specialties
UNION ALL SELECT 'specialties' AS table_name, 'not_null' AS "check", 'visit_duration_min' AS subject, count(*) FILTER (WHERE visit_duration_min IS NULL) AS violations FROM specialties
UNION ALL SELECT 'doctors' AS table_name, 'not_null' AS "check", 'doctor_id' AS subject, count(*) FILTER (WHERE doctor_id IS NULL) AS violations FROM doctors
UNION ALL SELECT 'doctors' AS table_name, 'not_null' AS "check", 'doctor_name' AS subject, count(*) FILTER (WHERE doctor_name IS NULL) AS violations FROM doctors
UNION ALL SELECT 'doctors' AS table_name, 'not_null' AS "check", 'clinic_id' AS subject, count(*) FILTER (WHERE clinic_id IS NULL) AS violations FROM doctors
UNION ALL SELECT 'doctors' AS table_name, 'not_null' AS "check", 'specialty_id' AS subject, count(*) FILTER (WHERE specialty_id IS NULL) AS violations FROM doctors
UNION ALL SELECT 'doctors' AS table_name, 'not_null' AS "check", 'employment_type' AS subject, count(*) FILTER (WHERE employment_type IS NULL) AS violations FROM doctors
UNION ALL SELECT 'doctors' AS table_name, 'not_null' AS "check", 'active_from' AS subject, count(*) FILTER (WHERE active_from IS NULL) AS violations FROM doctors
UNION ALL SELECT 'patients' AS table_name, 'not_null' AS "check", 'patient_id' AS subject, count(*) FILTER (WHERE patient_id IS NULL) AS violations FROM patients
UNION ALL SELECT 'patients' AS table_name, 'not_null' AS "check", 'patient_type' AS subject, count(*) FILTER (WHERE patient_type IS NULL) AS violations FROM patients
UNION ALL SELECT 'patients' AS table_name, 'not_null' AS "check", 'registration_date' AS subject, count(*) FILTER (WHERE registration_date IS NULL) AS violations FROM patients
UNION ALL SELECT 'patients' AS table_name, 'not_null' AS "check", 'age_group' AS subject, count(*) FILTER (WHERE age_group IS NULL) AS violations FROM patients
UNION ALL SELECT 'patients' AS table_name, 'not_null' AS "check", 'city' AS subject, count(*) FILTER (WHERE city IS NULL) AS violations FROM patients
UNION ALL SELECT 'slots' AS table_name, 'not_null' AS "check", 'slot_id' AS subject, count(*) FILTER (WHERE slot_id IS NULL) AS violations FROM slots
UNION ALL SELECT 'slots' AS table_name, 'not_null' AS "check", 'doctor_id' AS subject, count(*) FILTER (WHERE doctor_id IS NULL) AS violations FROM slots
UNION ALL SELECT 'slots' AS table_name, 'not_null' AS "check", 'clinic_id' AS subject, count(*) FILTER (WHERE clinic_id IS NULL) AS violations FROM slots
UNION ALL SELECT 'slots' AS table_name, 'not_null' AS "check", 'specialty_id' AS subject, count(*) FILTER (WHERE specialty_id IS NULL) AS violations FROM slots
UNION ALL SELECT 'slots' AS table_name, 'not_null' AS "check", 'slot_start' AS subject, count(*) FILTER (WHERE slot_start IS NULL) AS violations FROM slots
UNION ALL SELECT 'slots' AS table_name, 'not_null' AS "check", 'slot_end' AS subject, count(*) FILTER (WHERE slot_end IS NULL) AS violations FROM slots
UNION ALL SELECT 'slots' AS table_name, 'not_null' AS "check", 'slot_date' AS subject, count(*) FILTER (WHERE slot_date IS NULL) AS violations FROM slots
UNION ALL SELECT 'slots' AS table_name, 'not_null' AS "check", 'slot_hour' AS subject, count(*) FILTER (WHERE slot_hour IS NULL) AS violations FROM slots
UNION ALL SELECT 'slots' AS table_name, 'not_null' AS "check", 'weekday_name' AS subject, count(*) FILTER (WHERE weekday_name IS NULL) AS violations FROM slots
UNION ALL SELECT 'slots' AS table_name, 'not_null' AS "check", 'is_available' AS subject, count(*) FILTER (WHERE is_available IS NULL) AS violations FROM slots
UNION ALL SELECT 'appointments_raw' AS table_name, 'not_null' AS "check", 'appointment_id' AS subject, count(*) FILTER (WHERE appointment_id IS NULL) AS violations FROM appointments_raw
UNION ALL SELECT 'appointments_raw' AS table_name, 'not_null' AS "check", 'slot_id' AS subject, count(*) FILTER (WHERE slot_id IS NULL) AS violations FROM appointments_raw
UNION ALL SELECT 'appointments_raw' AS table_name, 'not_null' AS "check", 'patient_id' AS subject, count(*) FILTER (WHERE patient_id IS NULL) AS violations FROM appointments_raw
UNION ALL SELECT 'appointments_raw' AS table_name, 'not_null' AS "check", 'booked_at' AS subject, count(*) FILTER (WHERE booked_at IS NULL) AS violations FROM appointments_raw
UNION ALL SELECT 'clinics', 'unique', 'clinic_id', (SELECT count(*) FROM (SELECT clinic_id FROM clinics WHERE clinic_id IS NOT NULL GROUP BY clinic_id HAVING count(*) > 1))
UNION ALL SELECT 'specialties', 'unique', 'specialty_id', (SELECT count(*) FROM (SELECT specialty_id FROM specialties WHERE specialty_id IS NOT NULL GROUP BY specialty_id HAVING count(*) > 1))
UNION ALL SELECT 'specialties', 'unique', 'specialty_name', (SELECT count(*) FROM (SELECT specialty_name FROM specialties WHERE specialty_name IS NOT NULL GROUP BY specialty_name HAVING count(*) > 1))
UNION ALL SELECT 'doctors', 'unique', 'doctor_id', (SELECT count(*) FROM (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING count(*) > 1))
UNION ALL SELECT 'patients', 'unique', 'patient_id', (SELECT count(*) FROM (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1))
UNION ALL SELECT 'slots', 'unique', 'slot_id', (SELECT count(*) FROM (SELECT slot_id FROM slots WHERE slot_id IS NOT NULL GROUP BY slot_id HAVING count(*) > 1))
UNION ALL SELECT 'doctors', 'foreign_key', 'doctors.clinic_id', count(*) FROM doctors x WHERE x.clinic_id IS NOT NULL AND x.clinic_id NOT IN (SELECT clinic_id FROM clinics WHERE clinic_id IS NOT NULL)
UNION ALL SELECT 'doctors', 'foreign_key', 'doctors.specialty_id', count(*) FROM doctors x WHERE x.specialty_id IS NOT NULL AND x.specialty_id NOT IN (SELECT specialty_id FROM specialties WHERE specialty_id IS NOT NULL)
UNION ALL SELECT 'slots', 'foreign_key', 'slots.doctor_id', count(*) FROM slots x WHERE x.doctor_id IS NOT NULL AND x.doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL)
UNION ALL SELECT 'slots', 'foreign_key', 'slots.clinic_id', count(*) FROM slots x WHERE x.clinic_id IS NOT NULL AND x.clinic_id NOT IN (SELECT clinic_id FROM clinics WHERE clinic_id IS NOT NULL)
UNION ALL SELECT 'slots', 'foreign_key', 'slots.specialty_id', count(*) FROM slots x WHERE x.specialty_id IS NOT NULL AND x.specialty_id NOT IN (SELECT specialty_id FROM specialties WHERE specialty_id IS NOT NULL)
UNION ALL SELECT 'appointments_raw', 'foreign_key', 'appointments_raw.slot_id', count(*) FROM appointments_raw x WHERE x.slot_id IS NOT NULL AND x.slot_id NOT IN (SELECT slot_id FROM slots WHERE slot_id IS NOT NULL)
UNION ALL SELECT 'appointments_raw', 'foreign_key', 'appointments_raw.patient_id', count(*) FROM appointments_raw x WHERE x.patient_id IS NOT NULL AND x.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL SELECT 'clinics', 'max_length', 'clinic_name', count(*) FILTER (WHERE length(clinic_name) > 100) FROM clinics
UNION ALL SELECT 'clinics', 'max_length', 'city', count(*) FILTER (WHERE length(city) > 60) FROM clinics
UNION ALL SELECT 'clinics', 'max_length', 'region', count(*) FILTER (WHERE length(region) > 60) FROM clinics
UNION ALL SELECT 'specialties', 'max_length', 'specialty_name', count(*) FILTER (WHERE length(specialty_name) > 60) FROM specialties
UNION ALL SELECT 'doctors', 'max_length', 'doctor_name', count(*) FILTER (WHERE length(doctor_name) > 100) FROM doctors
UNION ALL SELECT 'doctors', 'max_length', 'employment_type', count(*) FILTER (WHERE length(employment_type) > 30) FROM doctors
UNION ALL SELECT 'patients', 'max_length', 'patient_type', count(*) FILTER (WHERE length(patient_type) > 30) FROM patients
UNION ALL SELECT 'patients', 'max_length', 'age_group', count(*) FILTER (WHERE length(age_group) > 20) FROM patients
UNION ALL SELECT 'patients', 'max_length', 'city', count(*) FILTER (WHERE length(city) > 60) FROM patients
UNION ALL SELECT 'slots', 'max_length', 'weekday_name', count(*) FILTER (WHERE length(weekday_name) > 10) FROM slots
UNION ALL SELECT 'appointments_raw', 'max_length', 'appointment_status', count(*) FILTER (WHERE length(appointment_status) > 40) FROM appointments_raw
UNION ALL SELECT 'appointments_raw', 'max_length', 'cancellation_reason', count(*) FILTER (WHERE length(cancellation_reason) > 100) FROM appointments_raw
UNION ALL SELECT 'appointments_raw', 'max_length', 'payment_status', count(*) FILTER (WHERE length(payment_status) > 40) FROM appointments_raw
UNION ALL SELECT 'appointments_raw', 'max_length', 'source_channel', count(*) FILTER (WHERE length(source_channel) > 40) FROM appointments_raw
