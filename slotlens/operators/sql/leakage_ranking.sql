WITH {views},
g AS (
    SELECT specialty_name, clinic_name, count(*) AS appointments,
           CAST(round(sum(revenue_lost), 2) AS DECIMAL(18,2)) AS revenue_leakage
    FROM clean GROUP BY specialty_name, clinic_name
)
SELECT *, CAST(rank() OVER (ORDER BY revenue_leakage DESC) AS INTEGER) AS leakage_rank
FROM g ORDER BY leakage_rank
