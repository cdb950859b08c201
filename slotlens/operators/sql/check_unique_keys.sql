SELECT 'clinics' AS table_name, 'clinic_id' AS key_column, CAST(clinic_id AS VARCHAR) AS key_value, count(*) AS row_count FROM clinics WHERE clinic_id IS NOT NULL GROUP BY clinic_id HAVING count(*) > 1
UNION ALL SELECT 'specialties', 'specialty_id', CAST(specialty_id AS VARCHAR), count(*) FROM specialties WHERE specialty_id IS NOT NULL GROUP BY specialty_id HAVING count(*) > 1
UNION ALL SELECT 'specialties', 'specialty_name', specialty_name, count(*) FROM specialties WHERE specialty_name IS NOT NULL GROUP BY specialty_name HAVING count(*) > 1
UNION ALL SELECT 'doctors', 'doctor_id', CAST(doctor_id AS VARCHAR), count(*) FROM doctors WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING count(*) > 1
UNION ALL SELECT 'patients', 'patient_id', CAST(patient_id AS VARCHAR), count(*) FROM patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1
UNION ALL SELECT 'slots', 'slot_id', CAST(slot_id AS VARCHAR), count(*) FROM slots WHERE slot_id IS NOT NULL GROUP BY slot_id HAVING count(*) > 1
