SELECT min(slot_date) AS first_slot_date, max(slot_date) AS last_slot_date, count(*) AS slots
FROM slots
