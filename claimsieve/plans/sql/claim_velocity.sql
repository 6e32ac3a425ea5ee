SELECT claim_id,
       CASE WHEN has_patient THEN count(*) OVER patient END AS patient_claims,
       CASE WHEN has_patient THEN coalesce(sum(amount) OVER patient, 0) END AS patient_amount,
       CASE WHEN has_patient THEN (visit_date - max(visit_date) OVER earlier)::INTEGER END
           AS days_since_previous,
       CASE WHEN has_provider THEN count(*) OVER provider END AS provider_claims,
       CASE WHEN has_provider THEN coalesce(sum(amount) OVER provider, 0) END AS provider_amount
FROM (
    SELECT DISTINCT *,
           patient_id IS NOT NULL AND visit_date IS NOT NULL AS has_patient,
           provider_id IS NOT NULL AND visit_date IS NOT NULL AS has_provider
    FROM ${usable_claims}
)
WINDOW patient AS (PARTITION BY patient_id ORDER BY visit_date RANGE INTERVAL 30 DAYS PRECEDING),
       provider AS (PARTITION BY provider_id ORDER BY visit_date RANGE INTERVAL 30 DAYS PRECEDING),
       earlier AS (PARTITION BY patient_id ORDER BY visit_date
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
