WITH verdicts AS (
    SELECT is_injected_fraud AS fraud,
           list_sum([flagged_provider, flagged_amount, flagged_frequency]::INTEGER[]) AS fired,
           unnest(['provider', 'amount', 'frequency']) AS rule,
           unnest([flagged_provider, flagged_amount, flagged_frequency]) AS flag
    FROM ${scored_claims}
)
SELECT rule,
       count(*) FILTER (flag) AS flagged_count,
       count(*) FILTER (flag AND fraud) AS tp,
       count(*) FILTER (flag AND NOT fraud) AS fp,
       count(*) FILTER (NOT flag AND fraud) AS fn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       count(*) FILTER (flag AND fired = 1 AND fraud) AS sole_tp,
       count(*) FILTER (flag AND fired = 1 AND NOT fraud) AS sole_fp
FROM unnest(['provider', 'amount', 'frequency']) AS rules(rule) LEFT JOIN verdicts USING (rule)
GROUP BY rule
