WITH book AS (FROM claims),
runs AS (
    SELECT 1 AS step, *
    FROM (WITH claims AS (FROM book WHERE report_date <= DATE '2025-03-31') FROM ${scored_claims})
    UNION ALL
    SELECT 2 AS step, *
    FROM (WITH claims AS (FROM book WHERE report_date <= DATE '2025-06-30') FROM ${scored_claims})
    UNION ALL
    SELECT 3 AS step, *
    FROM (WITH claims AS (FROM book WHERE report_date <= DATE '2025-09-30') FROM ${scored_claims})
    UNION ALL
    SELECT 4 AS step, *
    FROM (WITH claims AS (FROM book WHERE report_date <= DATE '2025-12-31') FROM ${scored_claims})
    UNION ALL
    SELECT 5 AS step, *
    FROM (WITH claims AS (FROM book WHERE report_date <= DATE '2026-03-31') FROM ${scored_claims})
    UNION ALL
    SELECT 6 AS step, *
    FROM (WITH claims AS (FROM book WHERE report_date <= DATE '2026-06-30') FROM ${scored_claims})
),
previous AS (SELECT DISTINCT step + 1 AS step, claim_id, is_flagged AS was_flagged FROM runs)
SELECT (DATE '2025-01-01' + to_months(3 * step::INTEGER))::DATE - 1 AS as_of,
       count(claim_id) AS claim_count,
       count(*) FILTER (is_flagged) AS flagged_count,
       count(DISTINCT provider_id) FILTER (flagged_provider) AS flagged_providers,
       count(*) FILTER (is_flagged AND NOT was_flagged) AS raised_count,
       count(*) FILTER (was_flagged AND NOT is_flagged) AS cleared_count
FROM generate_series(1, 6) AS steps(step)
LEFT JOIN runs USING (step)
LEFT JOIN previous USING (step, claim_id)
GROUP BY step
