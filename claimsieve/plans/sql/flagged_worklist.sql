SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, claim_id) AS position,
       claim_id, patient_id, provider_id, employer_id, diagnosis_category, claim_amount,
       visit_date, flag_reasons
FROM ${scored_amounts}
WHERE is_flagged
