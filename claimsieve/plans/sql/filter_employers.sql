SELECT filter_id, claim_id, employer_id, claim_amount, provider_z_score, is_flagged
FROM ${scored_claims}
JOIN saved_filters ON coalesce(len(employer_ids), 0) = 0 OR list_contains(employer_ids, employer_id)
