SELECT count(*) FILTER (is_flagged AND is_injected_fraud) AS tp,
       count(*) FILTER (is_flagged AND NOT is_injected_fraud) AS fp,
       count(*) FILTER (NOT is_flagged AND is_injected_fraud) AS fn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM ${scored_claims}
