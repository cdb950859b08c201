WITH {views},
g AS (
    SELECT specialty_name, clinic_name, count(*) AS appointments,
           CAST(sum(is_no_show) AS BIGINT) AS no_show_appointments
    FROM clean GROUP BY specialty_name, clinic_name HAVING count(*) >= 80
),
r AS (
    SELECT specialty_name, clinic_name, appointments, no_show_appointments,
           CAST(CAST((2 * no_show_appointments * 10000 + appointments) // (2 * appointments) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS no_show_rate
    FROM g
)
SELECT *, CAST(rank() OVER (ORDER BY no_show_rate DESC) AS INTEGER) AS no_show_rank
FROM r ORDER BY no_show_rank, appointments DESC
