WITH quarters AS (
    SELECT provider_id, date_trunc('quarter', visit_date)::DATE AS visit_quarter,
           count(*) AS claim_count,
           avg(amount) AS avg_claim_amount,
           (avg_claim_amount - avg(avg_claim_amount) OVER (PARTITION BY visit_quarter))
               / nullif(stddev_samp(avg_claim_amount) OVER (PARTITION BY visit_quarter), 0)
               AS z_score
    FROM ${usable_claims}
    WHERE provider_id IS NOT NULL AND visit_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY provider_id, visit_quarter
)
SELECT this.*, earlier.z_score AS previous_z,
       coalesce(this.z_score > 2.5, false) AS flagged,
       flagged AND coalesce(previous_z <= 2.5, true) AS newly_flagged
FROM quarters AS this
LEFT JOIN quarters AS earlier
  ON earlier.provider_id = this.provider_id
 AND earlier.visit_quarter = this.visit_quarter - INTERVAL 3 MONTHS
