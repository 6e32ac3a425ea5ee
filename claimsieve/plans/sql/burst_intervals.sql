-- Every four consecutive claims of a patient that span at most 30 days.
SELECT patient_id, visit_date AS first_day,
       lead(visit_date, 3) OVER (PARTITION BY patient_id ORDER BY visit_date) AS last_day
FROM claims
WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL
QUALIFY last_day - first_day <= 30
