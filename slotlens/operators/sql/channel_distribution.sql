SELECT min(source_channel) AS source_channel, count(*) AS "rows"
FROM appointments_raw
GROUP BY lower(source_channel)
ORDER BY "rows" DESC
