WITH settings AS (
    SELECT 'provider' AS rule, unnest(['1.5', '2.0', '2.5', '3.0', '3.5']) AS setting
    UNION ALL
    SELECT 'amount', unnest(['1.0', '1.5', '2.0', '3.0'])
    UNION ALL
    SELECT 'frequency',
           unnest(flatten([[k || '/' || w FOR w IN [7, 14, 30, 60]] FOR k IN [3, 4, 5, 6]]))
),
verdicts AS (
    SELECT rule, setting, is_injected_fraud AS fraud, split(setting, '/')::DOUBLE[] AS v,
           coalesce(CASE rule
               WHEN 'provider' THEN z_score > v[1]
               WHEN 'amount' THEN amount NOT BETWEEN q1 - v[1] * (q3 - q1) AND q3 + v[1] * (q3 - q1)
               ELSE spans[v[1]::INTEGER] <= v[2]
           END, false) AS flag
    FROM settings LEFT JOIN ${rule_measures} ON true
)
SELECT rule, setting,
       count(*) FILTER (flag) AS flagged_count,
       count(*) FILTER (flag AND fraud) AS tp,
       count(*) FILTER (flag AND NOT fraud) AS fp,
       count(*) FILTER (NOT flag AND fraud) AS fn
FROM verdicts
GROUP BY rule, setting
