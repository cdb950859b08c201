WITH {views}
SELECT specialty_name, cancellation_reason, count(*) AS cancellations,
       CAST(sum(is_late_cancelled) AS BIGINT) AS late_cancellations,
       CAST(round(sum(revenue_lost), 2) AS DECIMAL(18,2)) AS revenue_lost
FROM clean WHERE is_cancelled = 1
GROUP BY specialty_name, cancellation_reason
ORDER BY cancellations DESC
