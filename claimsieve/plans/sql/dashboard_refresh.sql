SELECT filter_id, claim_count, flagged_count, total_amount,
       top_category, top_provider, top_claim,
       (SELECT precision FROM ${precision_recall}) AS precision,
       (SELECT recall FROM ${precision_recall}) AS recall
FROM ${portfolio_kpis}
LEFT JOIN (
    SELECT filter_id, diagnosis_category AS top_category FROM ${category_summary} WHERE position = 1
) USING (filter_id)
LEFT JOIN (
    SELECT filter_id, provider_id AS top_provider FROM ${top_providers} WHERE position = 1
) USING (filter_id)
LEFT JOIN (
    SELECT filter_id, first(claim_id ORDER BY amount DESC NULLS LAST, claim_id) AS top_claim
    FROM ${selected_claims}
    WHERE is_flagged
    GROUP BY filter_id
) USING (filter_id)
