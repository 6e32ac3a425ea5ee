WITH dated AS (
    SELECT diagnosis_category, date_trunc('month', visit_date)::DATE AS visit_month, amount
    FROM ${usable_claims}
    WHERE diagnosis_category IS NOT NULL AND visit_date IS NOT NULL AND amount IS NOT NULL
),
baselines AS (
    SELECT months.*, count(amount) AS baseline_count,
           quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
    FROM (SELECT DISTINCT diagnosis_category, visit_month FROM dated) AS months
    LEFT JOIN dated
      ON dated.diagnosis_category = months.diagnosis_category
     AND date_diff('month', dated.visit_month, months.visit_month) BETWEEN 1 AND 6
    GROUP BY ALL
),
fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM dated JOIN baselines USING (diagnosis_category, visit_month)
)
SELECT diagnosis_category, visit_month, baseline_count, lower_bound, upper_bound,
       count(*) AS claim_count,
       count(*) FILTER (amount < lower_bound) AS low_count,
       count(*) FILTER (amount > upper_bound) AS high_count
FROM fenced
GROUP BY ALL
