WITH peers AS (
    SELECT provider_id, coalesce(provider_kind, 'unknown') AS peer_group, avg_claim_amount,
           median(avg_claim_amount) OVER (PARTITION BY peer_group) AS peer_median
    FROM ${provider_stats} LEFT JOIN providers USING (provider_id)
    WHERE claim_count > 0
)
SELECT *,
       median(abs(avg_claim_amount - peer_median)) OVER (PARTITION BY peer_group) AS peer_mad,
       0.6745 * (avg_claim_amount - peer_median) / nullif(peer_mad, 0) AS robust_z,
       coalesce(robust_z > 3.5, false) AS flagged
FROM peers
