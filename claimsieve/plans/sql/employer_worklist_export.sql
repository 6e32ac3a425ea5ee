SELECT coalesce(employers.employer_id, 'unassigned') AS folder, employer_name,
       count(*) AS claim_count, coalesce(sum(amount), 0) AS total_amount
FROM ${scored_amounts} AS scored LEFT JOIN employers ON scored.employer_id = employers.employer_id
WHERE is_flagged
GROUP BY ALL
