WITH {views}
SELECT clinic_id, clinic_name, specialty_id, specialty_name, month_start, total_slots,
       available_slots, booked_slots, unused_slots, total_appointments, attended_appointments,
       no_show_appointments, cancelled_appointments, late_cancelled_appointments, no_show_rate,
       cancellation_rate, late_cancellation_rate, utilization_rate, avg_wait_time_days,
       avg_booking_lead_days, revenue_leakage
FROM measures WHERE grain = 'clinic_specialty_month'
