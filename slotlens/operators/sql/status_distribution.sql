SELECT min(appointment_status) AS appointment_status, count(*) AS "rows"
FROM appointments_raw
GROUP BY lower(appointment_status)
ORDER BY "rows" DESC
