WITH history AS (SELECT * FROM claims WHERE visit_date < DATE '2026-01-01'),
scores AS (WITH claims AS (FROM history) SELECT provider_id, z_score FROM ${provider_zscores}),
fences AS (WITH claims AS (FROM history) FROM ${category_fences}),
flags AS (
    SELECT claim_id, z_score AS provider_z_score, lower_bound, upper_bound,
           coalesce(z_score > 2.5, false) AS flagged_provider,
           coalesce(amount NOT BETWEEN lower_bound AND upper_bound, false) AS flagged_amount,
           coalesce(patient_id IN (SELECT patient_id FROM ${burst_intervals}), false)
               AS flagged_frequency
    FROM ${usable_claims}
    LEFT JOIN scores USING (provider_id)
    LEFT JOIN fences USING (diagnosis_category)
    WHERE visit_date >= DATE '2026-01-01'
)
SELECT *, flagged_provider OR flagged_amount OR flagged_frequency AS is_flagged FROM flags
