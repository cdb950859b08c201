WITH {views}
SELECT specialty_name, total_appointments, avg_wait_time_days, avg_booking_lead_days,
       CAST(rank() OVER (ORDER BY avg_wait_time_days DESC NULLS LAST) AS INTEGER) AS waiting_time_rank
FROM measures WHERE grain = 'specialty'
ORDER BY waiting_time_rank
