SELECT provider_id, avg(amount) AS avg_claim_amount, count(amount) AS claim_count
FROM ${usable_claims}
WHERE provider_id IS NOT NULL
GROUP BY provider_id
