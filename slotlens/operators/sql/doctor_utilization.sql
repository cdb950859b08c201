WITH {views}
SELECT doctor_id, doctor_name, clinic_name, specialty_name, available_slots, booked_slots,
       unused_slots, utilization_rate, average_fee
FROM measures WHERE grain = 'doctor' AND available_slots >= 120
