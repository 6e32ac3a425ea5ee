SELECT filter_id, diagnosis_category,
       coalesce(sum(amount), 0) AS total_amount,
       count(*) FILTER (is_flagged) AS flagged,
       row_number() OVER (PARTITION BY filter_id
                          ORDER BY total_amount DESC, diagnosis_category) AS position
FROM ${selected_claims}
WHERE diagnosis_category IS NOT NULL
GROUP BY filter_id, diagnosis_category
