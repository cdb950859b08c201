WITH {views},
per_slot AS (
    SELECT doctor_id, doctor_name, month_start, slot_id, standard_fee,
           count(appointment_id) AS bookings
    FROM fact WHERE is_available = 0
    GROUP BY doctor_id, doctor_name, month_start, slot_id, standard_fee
)
SELECT doctor_id, doctor_name, month_start, count(*) AS blocked_slots,
       CAST(sum(bookings) AS BIGINT) AS bookings_on_blocked,
       CAST(sum(standard_fee) AS DECIMAL(18,2)) AS blocked_fee_value
FROM per_slot GROUP BY doctor_id, doctor_name, month_start
