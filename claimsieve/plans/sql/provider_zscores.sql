SELECT *,
       (avg_claim_amount - avg(avg_claim_amount) OVER ())
           / nullif(stddev_samp(avg_claim_amount) OVER (), 0) AS z_score,
       coalesce(z_score > 2.5, false) AS flagged_provider
FROM ${provider_stats}
