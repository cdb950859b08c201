WITH g AS (
    SELECT min(appointment_status) AS appointment_status, count(*) AS n
    FROM appointments_raw GROUP BY lower(appointment_status)
)
SELECT appointment_status,
       lower(translate(trim(appointment_status, ' '), '- ', '__')) AS normalized_candidate,
       n AS "rows"
FROM g ORDER BY n DESC
