WITH {views},
per_slot AS (
    SELECT slot_id, doctor_id, slot_date, is_available, CAST(sum(is_booked) AS BIGINT) AS bookings
    FROM fact GROUP BY slot_id, doctor_id, slot_date, is_available
)
SELECT slot_id, 'double_booked' AS issue, doctor_id, slot_date, bookings FROM per_slot WHERE bookings >= 2
UNION ALL
SELECT slot_id, 'booked_blocked', doctor_id, slot_date, bookings FROM per_slot
WHERE is_available = 0 AND bookings >= 1
