SELECT nullif(claim_id, '') AS claim_id,
       nullif(patient_id, '') AS patient_id,
       nullif(employer_id, '') AS employer_id,
       nullif(provider_id, '') AS provider_id,
       age,
       nullif(gender, '') AS gender,
       nullif(diagnosis_category, '') AS diagnosis_category,
       amount AS claim_amount,
       visit_date, report_date, is_injected_fraud
FROM ${usable_claims}
