WITH {views},
g AS (
    SELECT clinic_id, clinic_name, weekday_name, time_block,
           CAST(sum(CAST(is_available = 1 AS INTEGER)) AS BIGINT) AS available_slots,
           CAST(sum(CAST(is_booked = 1 AS INTEGER)) AS BIGINT) AS booked_slots,
           CAST(sum(CAST(is_unused = 1 AS INTEGER)) AS BIGINT) AS unused_slots,
           CAST(coalesce(sum(CASE WHEN is_unused = 1 THEN standard_fee END), 0) AS DECIMAL(18,2)) AS lost_capacity_value
    FROM fact GROUP BY clinic_id, clinic_name, weekday_name, time_block
)
SELECT clinic_id, clinic_name, weekday_name, time_block, available_slots, booked_slots, unused_slots,
       CASE WHEN available_slots > 0 THEN CAST(CAST((2 * unused_slots * 10000 + available_slots) // (2 * available_slots) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS unused_share,
       lost_capacity_value
FROM g ORDER BY lost_capacity_value DESC
