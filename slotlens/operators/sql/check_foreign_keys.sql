SELECT 'doctors.clinic_id->clinics' AS constraint_name, count(*) AS violations FROM doctors x WHERE x.clinic_id IS NOT NULL AND x.clinic_id NOT IN (SELECT clinic_id FROM clinics WHERE clinic_id IS NOT NULL)
UNION ALL SELECT 'doctors.specialty_id->specialties', count(*) FROM doctors x WHERE x.specialty_id IS NOT NULL AND x.specialty_id NOT IN (SELECT specialty_id FROM specialties WHERE specialty_id IS NOT NULL)
UNION ALL SELECT 'slots.doctor_id->doctors', count(*) FROM slots x WHERE x.doctor_id IS NOT NULL AND x.doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL)
UNION ALL SELECT 'slots.clinic_id->clinics', count(*) FROM slots x WHERE x.clinic_id IS NOT NULL AND x.clinic_id NOT IN (SELECT clinic_id FROM clinics WHERE clinic_id IS NOT NULL)
UNION ALL SELECT 'slots.specialty_id->specialties', count(*) FROM slots x WHERE x.specialty_id IS NOT NULL AND x.specialty_id NOT IN (SELECT specialty_id FROM specialties WHERE specialty_id IS NOT NULL)
UNION ALL SELECT 'appointments_raw.slot_id->slots', count(*) FROM appointments_raw x WHERE x.slot_id IS NOT NULL AND x.slot_id NOT IN (SELECT slot_id FROM slots WHERE slot_id IS NOT NULL)
UNION ALL SELECT 'appointments_raw.patient_id->patients', count(*) FROM appointments_raw x WHERE x.patient_id IS NOT NULL AND x.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
