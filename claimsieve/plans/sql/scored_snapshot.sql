SELECT employer_id,
       count(*) AS claim_count,
       coalesce(sum(amount), 0) AS total_amount,
       count(*) FILTER (flagged_provider) AS provider_flags,
       count(*) FILTER (flagged_amount) AS amount_flags,
       count(*) FILTER (flagged_frequency) AS frequency_flags,
       count(*) FILTER (is_flagged) AS flagged_count
FROM ${scored_amounts}
GROUP BY employer_id
