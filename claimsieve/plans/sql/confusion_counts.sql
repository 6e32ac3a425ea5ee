WITH segmented AS (
    SELECT is_flagged, is_injected_fraud,
           unnest(['category', 'employer', 'gender', 'age']) AS dimension,
           unnest([diagnosis_category, employer_id, gender,
                   CASE WHEN age NOT BETWEEN 0 AND 70 THEN 'other'
                        WHEN age < 18 THEN '0-17'
                        WHEN age < 40 THEN '18-39'
                        WHEN age < 60 THEN '40-59'
                        WHEN age <= 70 THEN '60-70' END]) AS segment
    FROM ${scored_claims}
)
SELECT dimension, segment,
       count(*) AS claim_count,
       count(*) FILTER (is_flagged AND is_injected_fraud) AS tp,
       count(*) FILTER (is_flagged AND NOT is_injected_fraud) AS fp,
       count(*) FILTER (NOT is_flagged AND is_injected_fraud) AS fn,
       count(*) FILTER (NOT is_flagged AND NOT is_injected_fraud) AS tn,
       avg(is_flagged::INTEGER) AS flag_rate
FROM segmented
GROUP BY dimension, segment
