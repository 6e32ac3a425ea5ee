WITH visits AS (SELECT * FROM claims WHERE provider_id IS NOT NULL)
SELECT patient_id,
       count(DISTINCT provider_id) AS peak_providers,
       window_start,
       count(DISTINCT claim_id) AS window_claims
FROM (SELECT DISTINCT patient_id, visit_date AS window_start FROM visits)
JOIN visits USING (patient_id)
WHERE visit_date - window_start BETWEEN 0 AND 30
GROUP BY patient_id, window_start
HAVING peak_providers >= 4
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY peak_providers DESC, window_start) = 1
