WITH {views},
g AS (
    SELECT specialty_name, age_group, count(*) AS appointments,
           CAST(sum(is_no_show) AS BIGINT) AS no_show_appointments,
           CAST(round(sum(revenue_lost), 2) AS DECIMAL(18,2)) AS revenue_leakage
    FROM clean GROUP BY specialty_name, age_group
)
SELECT specialty_name, age_group, appointments, no_show_appointments,
       CAST(CAST((2 * no_show_appointments * 10000 + appointments) // (2 * appointments) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS no_show_rate,
       revenue_leakage
FROM g
