SELECT claim_id, first(claim_id) OVER visit AS original_claim_id, provider_id, claim_amount,
       (report_date - first(report_date) OVER visit)::INTEGER AS days_later
FROM (SELECT DISTINCT * FROM ${usable_claims})
WHERE patient_id IS NOT NULL AND provider_id IS NOT NULL AND diagnosis_category IS NOT NULL
  AND visit_date IS NOT NULL AND amount > 0
WINDOW visit AS (PARTITION BY patient_id, provider_id, diagnosis_category, visit_date, amount
                 ORDER BY report_date NULLS LAST, claim_id)
QUALIFY row_number() OVER visit > 1
