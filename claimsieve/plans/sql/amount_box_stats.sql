WITH boxed AS (
    SELECT filter_id, diagnosis_category, flagged_amount, amount,
           quantile_cont(amount, 0.25) OVER box AS low,
           quantile_cont(amount, 0.75) OVER box AS high,
           amount BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS in_reach
    FROM ${selected_claims}
    WHERE diagnosis_category IS NOT NULL AND amount IS NOT NULL
    WINDOW box AS (PARTITION BY filter_id, diagnosis_category, flagged_amount)
)
SELECT filter_id, diagnosis_category, flagged_amount,
       count(*) AS claim_count,
       min(amount) AS min_amount,
       min(low) AS q1,
       median(amount) AS median,
       min(high) AS q3,
       max(amount) AS max_amount,
       min(amount) FILTER (in_reach) AS whisker_low,
       max(amount) FILTER (in_reach) AS whisker_high
FROM boxed
GROUP BY ALL
