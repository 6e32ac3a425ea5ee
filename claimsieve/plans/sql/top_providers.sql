SELECT filter_id,
       row_number() OVER (PARTITION BY filter_id
                          ORDER BY provider_z_score DESC, provider_id) AS position,
       provider_id, provider_z_score
FROM (SELECT DISTINCT filter_id, provider_id, provider_z_score FROM ${selected_claims})
WHERE provider_z_score IS NOT NULL
QUALIFY position <= 10
