WITH {views}
SELECT grain, month_start, specialty_id, clinic_id, total_slots, available_slots, booked_slots,
       unused_slots, total_appointments, attended_appointments, no_show_appointments,
       cancelled_appointments, late_cancelled_appointments, no_show_rate, cancellation_rate,
       late_cancellation_rate, utilization_rate, avg_wait_time_days, avg_booking_lead_days,
       revenue_leakage
FROM measures WHERE grain IN ('network', 'month', 'specialty', 'clinic')
