SELECT claims.*, z_score AS provider_z_score, coalesce(flagged_provider, false) AS flagged_provider
FROM claims LEFT JOIN ${provider_zscores} USING (provider_id)
