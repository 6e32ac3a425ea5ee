-- The names of the rules that flag each claim.
SELECT claim_id,
       coalesce(nullif(concat_ws(',', CASE WHEN flagged_provider THEN 'provider' END,
                                      CASE WHEN flagged_amount THEN 'amount' END,
                                      CASE WHEN flagged_frequency THEN 'frequency' END), ''), '-')
           AS rules
FROM ${scored_claims}
