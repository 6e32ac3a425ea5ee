WITH worklist AS (
    SELECT amount, is_injected_fraud AS fraud, count(*) OVER () AS listed,
           row_number() OVER (ORDER BY amount DESC NULLS LAST, claim_id) AS position
    FROM ${scored_amounts}
    WHERE is_flagged
)
SELECT budget::INTEGER AS budget_pct,
       count(position) AS reviewed,
       count(*) FILTER (fraud) AS fraud_found,
       coalesce(sum(amount) FILTER (fraud), 0) AS fraud_amount,
       coalesce(fraud_found / (SELECT nullif(count(*), 0) FROM claims WHERE is_injected_fraud), 0)
           AS recall
FROM generate_series(1, 100) AS budgets(budget)
LEFT JOIN worklist ON position <= (listed * budget + 99) // 100
GROUP BY budget
