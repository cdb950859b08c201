WITH {views},
terms AS (
    SELECT appointment_id, slot_id, patient_id, booked_at,
           0.055
           + CASE WHEN specialty_name = 'Dermatology' THEN 0.060 ELSE 0 END
           + CASE WHEN specialty_name = 'Physiotherapy' THEN 0.055 ELSE 0 END
           + CASE WHEN specialty_name = 'Orthopedics' THEN 0.020 ELSE 0 END
           + CASE WHEN weekday_name = 'Friday' AND slot_hour >= 13 THEN 0.045 ELSE 0 END
           + CASE WHEN weekday_name = 'Monday' AND slot_hour < 12 THEN 0.040 ELSE 0 END
           + CASE WHEN patient_type = 'first_time' THEN 0.038 ELSE 0 END
           + CASE WHEN booking_lead_days > 21 THEN 0.035 ELSE 0 END
           + CASE WHEN source_channel = 'mobile_app' THEN -0.010 ELSE 0 END AS raw_score,
           is_no_show
    FROM clean
)
SELECT appointment_id, slot_id, patient_id, booked_at,
       CAST(least(greatest(raw_score, 0.025), 0.26) AS DECIMAL(6,3)) AS risk_score
FROM terms
