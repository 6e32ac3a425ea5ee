SELECT patient_id, min(visit_date) AS first_burst_start, max(ahead) AS peak_claims
FROM (
    SELECT patient_id, visit_date,
           count(*) OVER (PARTITION BY patient_id ORDER BY visit_date
                          RANGE BETWEEN CURRENT ROW AND INTERVAL 30 DAYS FOLLOWING) AS ahead
    FROM claims
    WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL
)
WHERE ahead >= 4
GROUP BY patient_id
