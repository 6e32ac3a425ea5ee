WITH scored AS ${scored_amounts},
examples AS (
    SELECT provider_id,
           array_to_string(list(claim_id ORDER BY amount DESC NULLS LAST, claim_id)[:3], ',')
               AS top_claims
    FROM (SELECT DISTINCT provider_id, claim_id, amount FROM scored WHERE is_flagged)
    GROUP BY provider_id
)
SELECT provider_id, provider_z_score,
       count(*) AS claim_count,
       count(*) FILTER (is_flagged) AS flagged_count,
       count(DISTINCT patient_id) FILTER (flagged_frequency) AS burst_patients,
       coalesce(sum(amount - upper_bound) FILTER (amount > upper_bound), 0) AS excess_amount,
       top_claims
FROM scored JOIN examples USING (provider_id)
GROUP BY ALL
