WITH {views}
SELECT doctor_id, doctor_name, month_start, available_slots, booked_slots, unused_slots,
       utilization_rate, no_show_appointments
FROM measures WHERE grain = 'doctor_month'
