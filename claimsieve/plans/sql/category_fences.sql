SELECT diagnosis_category,
       count(amount) AS amount_count,
       quantile_cont(amount, 0.25) AS q1,
       quantile_cont(amount, 0.75) AS q3,
       q1 - 1.5 * (q3 - q1) AS lower_bound,
       q3 + 1.5 * (q3 - q1) AS upper_bound
FROM ${usable_claims}
WHERE diagnosis_category IS NOT NULL
GROUP BY diagnosis_category
