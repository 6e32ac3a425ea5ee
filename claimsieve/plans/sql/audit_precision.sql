WITH outcomes AS (
    SELECT claim_id, first(verdict ORDER BY audited_at DESC, audit_id DESC) AS verdict
    FROM claim_audits
    WHERE verdict IN ('fraud', 'clean')
    GROUP BY claim_id
),
audited_claims AS (
    SELECT verdict,
           unnest(['provider', 'amount', 'frequency', 'any', 'none']) AS rule,
           unnest([flagged_provider, flagged_amount, flagged_frequency, is_flagged, NOT is_flagged])
               AS applies
    FROM (SELECT DISTINCT * FROM ${scored_claims}) JOIN outcomes USING (claim_id)
),
rates AS (
    SELECT rule,
           count(*) FILTER (applies) AS audited,
           count(*) FILTER (applies AND verdict = 'fraud') AS confirmed,
           confirmed / nullif(audited, 0) AS p,
           1.96 * 1.96 / nullif(audited, 0) AS pull,
           sqrt(pull * p * (1 - p) + pull * pull / 4) AS margin
    FROM unnest(['provider', 'amount', 'frequency', 'any', 'none']) AS rules(rule)
    LEFT JOIN audited_claims USING (rule)
    GROUP BY rule
)
SELECT rule, audited, confirmed, p AS fraud_rate,
       CASE WHEN p = 0 THEN 0 ELSE (p + pull / 2 - margin) / (1 + pull) END AS rate_low,
       (p + pull / 2 + margin) / (1 + pull) AS rate_high
FROM rates
