WITH {views},
g AS (
    SELECT weekday_name, time_block, count(*) AS appointments,
           CAST(sum(is_no_show) AS BIGINT) AS no_show_appointments
    FROM clean GROUP BY weekday_name, time_block HAVING count(*) >= 100
)
SELECT weekday_name, time_block, appointments, no_show_appointments,
       CAST(CAST((2 * no_show_appointments * 10000 + appointments) // (2 * appointments) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS no_show_rate
FROM g ORDER BY no_show_rate DESC, appointments DESC
