WITH {views},
d AS (
    SELECT doctor_id, doctor_name, clinic_name, specialty_name, available_slots, booked_slots,
           unused_slots, utilization_rate,
           CAST(dense_rank() OVER (ORDER BY utilization_rate ASC) AS INTEGER) AS low_utilization_rank
    FROM measures WHERE grain = 'doctor' AND available_slots >= 120
)
SELECT * FROM d ORDER BY low_utilization_rank, available_slots DESC, doctor_id LIMIT 12
