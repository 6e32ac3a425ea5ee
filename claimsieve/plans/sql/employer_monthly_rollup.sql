SELECT ['employer_month', 'employer', 'month', 'total'][grouping(employer_id, visit_month) + 1]
           AS level,
       employer_id, visit_month,
       count(*) AS claim_count,
       count(*) FILTER (is_flagged) AS flagged_count,
       count(DISTINCT patient_id) AS patient_count,
       coalesce(sum(amount), 0) AS total_amount,
       coalesce(sum(amount) FILTER (is_flagged), 0) AS flagged_total
FROM (SELECT *, date_trunc('month', visit_date)::DATE AS visit_month FROM ${scored_amounts})
GROUP BY CUBE (employer_id, visit_month)
HAVING claim_count > 0
