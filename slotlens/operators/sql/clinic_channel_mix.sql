WITH {views},
g AS (
    SELECT clinic_id, clinic_name, CAST(date_trunc('month', slot_date) AS DATE) AS month_start,
           source_channel, count(*) AS bookings
    FROM clean GROUP BY ALL
),
t AS (
    SELECT g.*, CAST(sum(bookings) OVER (PARTITION BY clinic_id, month_start) AS BIGINT) AS clinic_month_bookings
    FROM g
)
SELECT clinic_id, clinic_name, month_start, source_channel, bookings, clinic_month_bookings,
       CAST(CAST((2 * bookings * 10000 + clinic_month_bookings) // (2 * clinic_month_bookings) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS channel_share
FROM t
