-- The dashboard's worklist, per saved filter.
SELECT filter_id,
       row_number() OVER (PARTITION BY filter_id
                          ORDER BY amount DESC NULLS LAST, claim_id) AS position,
       claim_id, patient_id, provider_id, employer_id, diagnosis_category, claim_amount,
       visit_date, flag_reasons, format('Rp {:,}', round_even(amount, 0)::HUGEINT) AS amount_text
FROM ${selected_claims}
WHERE is_flagged
