SELECT 'clinics' AS table_name, count(*) AS row_count FROM clinics
UNION ALL SELECT 'specialties', count(*) FROM specialties
UNION ALL SELECT 'doctors', count(*) FROM doctors
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'slots', count(*) FROM slots
UNION ALL SELECT 'appointments_raw', count(*) FROM appointments_raw
