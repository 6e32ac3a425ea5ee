WITH boxed AS (
    SELECT *,
           quantile_cont(claim_amount, 0.25) OVER box AS q1,
           quantile_cont(claim_amount, 0.75) OVER box AS q3
    FROM ${amount_outliers}
    WHERE diagnosis_category IS NOT NULL AND isfinite(claim_amount)
    WINDOW box AS (PARTITION BY diagnosis_category, flagged_amount)
)
SELECT claim_id, diagnosis_category, flagged_amount, claim_amount,
       CASE WHEN claim_amount > q3 + 1.5 * (q3 - q1) THEN 'high'
            WHEN claim_amount < q1 - 1.5 * (q3 - q1) THEN 'low' END AS side
FROM boxed
WHERE side IS NOT NULL
