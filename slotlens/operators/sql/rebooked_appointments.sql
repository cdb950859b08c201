WITH {views}
SELECT appointment_id, count(*) AS clean_rows, count(DISTINCT slot_id) AS distinct_slots,
       min(booked_at) AS first_booked_at, max(booked_at) AS last_booked_at
FROM clean GROUP BY appointment_id HAVING count(*) >= 2
