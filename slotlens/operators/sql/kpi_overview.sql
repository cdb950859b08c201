WITH {views}
SELECT total_appointments, attended_appointments, no_show_rate, cancellation_rate,
       utilization_rate, avg_wait_time_days, avg_booking_lead_days, revenue_leakage
FROM measures WHERE grain = 'network'
