-- Each claim with what the rules measure, before any threshold. `spans[k]` is the fewest days
-- that k claims of its patient span.
SELECT c.*, z_score, q1, q3, spans
FROM ${usable_claims} AS c
LEFT JOIN ${provider_zscores} USING (provider_id)
LEFT JOIN ${category_fences} USING (diagnosis_category)
LEFT JOIN (
    SELECT patient_id,
           [list_min([days[i + k - 1] - days[i] FOR i IN generate_series(1, len(days))])
            FOR k IN generate_series(1, 6)] AS spans
    FROM (
        SELECT patient_id, list(visit_date ORDER BY visit_date) AS days
        FROM claims
        WHERE visit_date IS NOT NULL
        GROUP BY patient_id
    )
) USING (patient_id)
