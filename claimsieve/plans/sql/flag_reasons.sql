SELECT flag_reasons, flagged_provider, flagged_amount, flagged_frequency,
       count(*) AS claim_count, coalesce(sum(amount), 0) AS total_amount
FROM ${scored_amounts}
GROUP BY ALL
