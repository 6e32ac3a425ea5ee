SELECT count(*) AS claim_count,
       count(*) FILTER (is_injected_fraud) AS labelled_count,
       count(*) FILTER (is_injected_fraud IS NULL) AS unknown_count,
       coalesce(100 * labelled_count / nullif(claim_count, 0), 0) AS labelled_pct
FROM claims
