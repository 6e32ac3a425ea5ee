SELECT filter_id,
       count(claim_id) AS claim_count,
       coalesce(sum(amount), 0) AS total_amount,
       count(*) FILTER (is_flagged) AS flagged_count,
       coalesce(100 * flagged_count / nullif(claim_count, 0), 0) AS flagged_pct,
       coalesce(sum(amount) FILTER (is_flagged), 0) AS flagged_total
FROM saved_filters LEFT JOIN ${selected_claims} USING (filter_id)
GROUP BY filter_id
