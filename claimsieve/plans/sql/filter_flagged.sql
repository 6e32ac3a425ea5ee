SELECT * FROM ${scored_claims} WHERE is_flagged
