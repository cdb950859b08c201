SELECT min(CAST(booked_at AS DATE)) AS first_booking_date,
       max(CAST(booked_at AS DATE)) AS last_booking_date,
       count(*) AS raw_appointment_rows
FROM appointments_raw
