SELECT filter_id, claim_id, employer_id, claim_amount, provider_z_score, is_flagged
FROM ${selected_claims}
