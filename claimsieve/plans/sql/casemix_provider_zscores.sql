WITH priced AS (
    SELECT provider_id, amount, avg(amount) OVER (PARTITION BY diagnosis_category) AS expected
    FROM ${usable_claims}
    WHERE provider_id IS NOT NULL AND diagnosis_category IS NOT NULL AND amount > 0
)
SELECT provider_id,
       count(*) AS claim_count,
       sum(amount) AS billed_amount,
       sum(expected) AS expected_amount,
       billed_amount / expected_amount AS cost_ratio,
       (cost_ratio - avg(cost_ratio) OVER ())
           / nullif(stddev_samp(cost_ratio) OVER (), 0) AS z_score,
       coalesce(z_score > 2.5, false) AS flagged
FROM priced
GROUP BY provider_id
